"""Default licence name and notice templates for licence scanning."""

from typing import NamedTuple


class Template(NamedTuple):
    """A licence text template. Square brackets mark key phrases, which must match word for word."""

    label: str
    wording: str


# Name-only templates for the four most common licence families.
LICENSE_NAMES = (
    Template("gpl", "[GNU General Public License]"),
    Template("apache", "[Apache License]"),
    Template("cc-by", "[CC BY]"),
    Template("mit", "[MIT License]"),
)

# Standard notices and opening sentences of public licences.
LICENSE_NOTICES = (
    Template("agpl", "[GNU Affero General Public License]"),
    Template("all-rights-reserved", "[All rights reserved]"),
    Template("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    Template("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, [are permitted] provided"
        " that the following conditions are met",
    ),
    Template("cc-by", "[Creative Commons Attribution]"),
    Template("cc-by-nc", "[CC BY-NC]"),
    Template("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    Template("cc-by-nd", "[CC BY-ND]"),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    Template("cc0", "[CC0 1.0] Universal"),
    Template("gpl-2.0", "under the [GNU General Public License], [version 2]"),
    Template("gpl-3.0", "under the [GNU General Public License], [version 3]"),
    Template(
        "gpl-2.0",
        "under the terms of the [GNU General Public License] as published by the Free Software Foundation; either"
        " [version 2] of the License",
    ),
    Template(
        "gpl-3.0",
        "under the terms of the [GNU General Public License] as published by the Free Software Foundation, either"
        " [version 3] of the License",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose [with or without fee] is"
        " hereby granted",
    ),
    Template("lgpl", "[GNU Lesser General Public License]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software [without restriction]',
    ),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)

DEFAULT_TEMPLATES = LICENSE_NAMES + LICENSE_NOTICES
