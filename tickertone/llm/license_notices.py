"""Common licence names and notice phrases, used as templates by the licence scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseFamily:
    """A licence family's ``names`` and the ``passages`` of its standard text that identify it."""

    names: tuple[str, ...] = ()
    passages: tuple[str, ...] = ()

    def templates(self) -> list[str]:
        return [
            template.format(name)
            for name in self.names
            for template in NOTICE_TEMPLATES
        ] + [*self.passages]


# Phrases around a licence name that distinguish a notice from a mere mention.
NOTICE_TEMPLATES = (
    "under {}",
    "under the {}",
    "under a {}",
    "terms of the {}",
    "governed by a {}",
    "License: {}",
    "SPDX-License-Identifier: {}",
)

# Text that precedes and follows a template in real notices.
NOTICE_PREFIXES = (
    "",
    "Licensed",
    "Released",
    "Distributed",
    "Published",
    "This work is licensed",
    "This software is made available",
    "The text is available",
    "Use of this source code is",
    "You can redistribute it and/or modify it under the",
    "Copyright (c) 2020 the authors. Licensed",
)
NOTICE_SUFFIXES = (
    "",
    "License",
    "2.0",
    "4.0",
    "Version 2.0",
    "version 3",
    "version 2.1 or later",
    "4.0 International License",
    "See the LICENSE file for details",
)

# Hard negatives: similar wording that grants or reserves no rights. {} takes a licence name.
MENTION_TEMPLATES = (
    "The {}",
    "She wrote an essay about the {}",
    "Is {} better for business",
    "They compared {} with two others",
    "The pilot lost a license",
    "The bar is licensed to sell wine",
    "All people have equal rights",
    "All seats are reserved",
    "The general public is invited",
    "The prisoner was released under the new law",
    "This work is published in version 3",
    "The software is distributed over many machines",
    "The domain is public",
    "The boat passed under the bridge",
    "Under the terms of the treaty, the island is governed by a council",
)

ALL_RIGHTS_RESERVED = "All-Rights-Reserved"

_CC_ATTRIBUTION = "Creative Commons Attribution"

FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT", "MIT License", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            " software and associated documentation files",
        ),
    ),
    "Apache": LicenseFamily(
        ("Apache", "Apache License", "Apache Software License"),
        (
            "Licensed to the Apache Software Foundation",
            "www.apache.org/licenses/LICENSE-2.0",
        ),
    ),
    "BSD": LicenseFamily(
        (
            "BSD",
            "BSD 3-Clause",
            "2-Clause BSD",
            "3-Clause BSD",
            "New BSD",
            "Simplified BSD",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC", "ISC License"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with"
            " or without fee is hereby granted",
        ),
    ),
    "GPL": LicenseFamily(
        ("GPL", "GPLv2", "GPLv3", "GNU GPL", "GNU General Public License")
    ),
    "LGPL": LicenseFamily(
        ("LGPL", "LGPLv3", "GNU LGPL", "GNU Lesser General Public License")
    ),
    "AGPL": LicenseFamily(
        ("AGPL", "AGPLv3", "GNU AGPL", "GNU Affero General Public License")
    ),
    "GFDL": LicenseFamily(("GFDL", "GNU Free Documentation License")),
    "MPL": LicenseFamily(("MPL", "Mozilla Public License")),
    "EPL": LicenseFamily(("EPL", "Eclipse Public License")),
    "CC-BY": LicenseFamily(("CC BY", _CC_ATTRIBUTION)),
    "CC-BY-SA": LicenseFamily(("CC BY-SA", f"{_CC_ATTRIBUTION}-ShareAlike")),
    "CC-BY-ND": LicenseFamily(("CC BY-ND", f"{_CC_ATTRIBUTION}-NoDerivatives")),
    "CC-BY-NC": LicenseFamily(
        ("CC BY-NC", "CC BY-NC-SA", "CC BY-NC-ND", f"{_CC_ATTRIBUTION}-NonCommercial")
    ),
    "Public-Domain": LicenseFamily(
        ("CC0", "Unlicense", "Creative Commons Zero"),
        ("released into the public domain", "dedicated to the public domain"),
    ),
    ALL_RIGHTS_RESERVED: LicenseFamily(
        passages=(
            "All rights reserved",
            "Alle Rechte vorbehalten",
            "Tous droits réservés",
            "Todos los derechos reservados",
        )
    ),
}
