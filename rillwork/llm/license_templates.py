"""Phrases and notice templates used for licence detection."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """A licence notice sentence. Words in `unless` exclude blocks that refer to a related licence."""

    label: str
    text: str
    unless: str = ""


# Exact phrases that identify a licence.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

_RESTRICTION_WORDS = "nc sa nd noncommercial sharealike noderivatives noderivs"

# Standard notices for widely used licences.
NOTICE_TEMPLATES = (
    Template("mit", "Released under the MIT License"),
    Template("mit", "Licensed under the MIT License"),
    Template("mit", "SPDX-License-Identifier: MIT"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    Template("apache-2", "Licensed under the Apache License, Version 2.0"),
    Template("apache-2", "SPDX-License-Identifier: Apache-2.0"),
    Template("apache-2", "www.apache.org/licenses/LICENSE-2.0"),
    Template("gpl-2", "GNU General Public License, version 2", "lesser library affero"),
    Template("gpl-2", "SPDX-License-Identifier: GPL-2.0"),
    Template("gpl-3", "GNU General Public License, version 3", "lesser affero"),
    Template("gpl-3", "SPDX-License-Identifier: GPL-3.0"),
    Template("lgpl", "GNU Lesser General Public License"),
    Template("agpl", "GNU Affero General Public License"),
    Template("mpl", "subject to the terms of the Mozilla Public License"),
    Template("epl", "under the terms of the Eclipse Public License"),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    Template(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    Template("cc0", "CC0 1.0 Universal"),
    Template("cc-by", "Licensed under CC BY", _RESTRICTION_WORDS),
    Template("cc-by", "Creative Commons Attribution License", _RESTRICTION_WORDS),
    Template("cc-by-sa", "Licensed under CC BY-SA", "nc"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike", "noncommercial"),
    Template("cc-by-nd", "Licensed under CC BY-ND", "nc"),
    Template("cc-by-nd", "Creative Commons Attribution-NoDerivatives", "noncommercial"),
    Template("cc-by-nc", "Licensed under CC BY-NC"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("all-rights-reserved", "All rights reserved"),
)
