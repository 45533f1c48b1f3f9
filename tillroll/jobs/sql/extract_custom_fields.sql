-- uses: parsed_elements
WITH candidates AS (
    SELECT source_path, element_number, id,
           regexp_extract(content, '(?i)^Receipt #([A-Za-z0-9]+)$', 1) AS number,
           regexp_extract(content, '(?i)^(?:TAX|VAT|GST) ([0-9]{1,3}(\.[0-9]{1,3})?)%', 1) AS rate,
           upper(regexp_extract(content, '(?is)^Service: (.+)$', 1)) AS kind,
           regexp_extract(content, '(?i)^Card \*\*\*\*([0-9]{4})$', 1) AS card
    FROM parsed_elements
)
SELECT source_path,
       first(number ORDER BY element_number) FILTER (number <> '') AS receipt_number,
       first(id ORDER BY element_number) FILTER (number <> '') AS receipt_number_citation,
       (first(rate ORDER BY element_number) FILTER (rate <> ''))::DECIMAL(6, 3) AS tax_rate,
       first(id ORDER BY element_number) FILTER (rate <> '') AS tax_rate_citation,
       first(CASE WHEN kind IN ('COUNTER', 'PICKUP', 'DELIVERY') THEN kind ELSE 'OTHER' END ORDER BY element_number)
           FILTER (kind <> '') AS service,
       first(id ORDER BY element_number) FILTER (kind <> '') AS service_citation,
       coalesce(list(card ORDER BY element_number) FILTER (card <> ''), []) AS card_endings
FROM parser_replies LEFT JOIN candidates USING (source_path)
GROUP BY source_path
