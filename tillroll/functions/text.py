"""Text and file name expressions. Whitespace means Unicode whitespace; Spark's ``trim`` removes only U+0020."""

from tillroll.functions.sql import literal, matches

WHITE_SPACE = r"\p{IsWhite_Space}"
SEPARATOR_CONTROLS = r"\x1C-\x1F"


def strip(text: str, characters: str = WHITE_SPACE) -> str:
    """Remove leading and trailing ``characters``, given as a regex character class without the brackets."""
    char_class = f"[{characters}]"
    pattern = rf"\A{char_class}++|(?<!{char_class}){char_class}++\z"
    return f"regexp_replace({text}, {literal(pattern)}, '')"


def is_blank(text: str) -> str:
    """Check whether the text is empty or contains only whitespace."""
    return matches(text, rf"\A{WHITE_SPACE}*+\z")


def match_key(text: str) -> str:
    """Normalize a name for matching: lowercase it, collapse whitespace and trim."""
    return f"trim(regexp_replace(lower({text}), {literal(WHITE_SPACE + '+')}, ' '))"


def words(*texts: str) -> str:
    """Tokenize strings or string arrays into distinct lowercase words (runs of letters). Nulls are ignored."""
    cleaned_text = (
        f"regexp_replace(concat_ws(' ', {', '.join(texts)}), {literal(r'\P{L}+')}, ' ')"
    )
    return f"array_remove(array_distinct(split(lower({cleaned_text}), ' ')), '')"


def file_name(path: str) -> str:
    """Return the part of the path after the last slash, or the whole path if it has no slash."""
    return f"substring_index({path}, '/', -1)"


def file_extension(path: str) -> str:
    """Return the lowercase extension after the file name's last dot, or null if the name has no dot."""
    return f"IF(contains({file_name(path)}, '.'), lower(substring_index({path}, '.', -1)), NULL)"
