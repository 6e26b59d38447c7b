"""Text templates for license detection."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

from glidepath.llm.words import split_words


@dataclass(frozen=True)
class LicenseTemplate:
    """A license phrase of at least two words. If ``verbatim``, its words must appear consecutively to match."""

    label: str
    text: str
    verbatim: bool = False

    def __post_init__(self) -> None:
        if not self.tokens:
            raise ValueError(f"a template needs at least two words: {self.text!r}")

    @property
    def tokens(self) -> list[str]:
        """The template's word bigrams, in order. Unlike single words, bigrams rarely match by chance."""
        return [" ".join(pair) for pair in pairwise(split_words(self.text))]


# The names of three license families.
LICENSE_NAMES = (
    LicenseTemplate("mit", "MIT License", verbatim=True),
    LicenseTemplate("apache", "Apache License", verbatim=True),
    LicenseTemplate("gpl", "General Public License", verbatim=True),
)

# Distinctive sentences from standard license notices, plus short forms and SPDX tags.
LICENSE_NOTICES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
    ),
    LicenseTemplate("mit", "SPDX-License-Identifier: MIT"),
    LicenseTemplate(
        "apache",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND",
    ),
    LicenseTemplate("apache", "SPDX-License-Identifier: Apache"),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate("gpl", "SPDX-License-Identifier: GPL"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    LicenseTemplate("bsd", "SPDX-License-Identifier: BSD"),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted",
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nd", "Creative Commons Attribution-NoDerivatives"),
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
)

LICENSE_TEMPLATES = LICENSE_NAMES + LICENSE_NOTICES
