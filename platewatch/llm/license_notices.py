"""Default license notices for the license scanner."""

from typing import NamedTuple

# License categories, ordered from least to most restrictive.
TERMS = ("public-domain", "permissive", "copyleft", "non-commercial", "proprietary")


class LicenseNotice(NamedTuple):
    """A notice text and the license it identifies."""

    license: str
    terms: str
    text: str


# Common one-line declarations and the opening sentences of standard license notices.
NOTICES = (
    LicenseNotice(
        "CC0-1.0", "public-domain", "CC0 1.0 Universal Public Domain Dedication"
    ),
    LicenseNotice(
        "Unlicense",
        "public-domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseNotice(
        "Apache-2.0", "permissive", "Licensed under the Apache License, Version 2.0"
    ),
    LicenseNotice("Apache-2.0", "permissive", "SPDX-License-Identifier: Apache-2.0"),
    LicenseNotice(
        "BSD",
        "permissive",
        "Redistribution and use in source and binary forms, with or without modification, "
        "are permitted provided that the following conditions are met",
    ),
    LicenseNotice("CC-BY-4.0", "permissive", "Licensed under CC BY 4.0"),
    LicenseNotice(
        "CC-BY-4.0", "permissive", "Creative Commons Attribution 4.0 International"
    ),
    LicenseNotice(
        "ISC",
        "permissive",
        "Permission to use, copy, modify, and/or distribute this software for any purpose "
        "with or without fee is hereby granted",
    ),
    LicenseNotice("MIT", "permissive", "Licensed under the MIT License"),
    LicenseNotice("MIT", "permissive", "Released under the MIT License"),
    LicenseNotice("MIT", "permissive", "SPDX-License-Identifier: MIT"),
    LicenseNotice(
        "MIT",
        "permissive",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    LicenseNotice(
        "AGPL-3.0", "copyleft", "GNU Affero General Public License, version 3"
    ),
    LicenseNotice("CC-BY-SA-4.0", "copyleft", "Licensed under CC BY-SA 4.0"),
    LicenseNotice(
        "CC-BY-SA-4.0", "copyleft", "Creative Commons Attribution-ShareAlike 4.0"
    ),
    LicenseNotice(
        "GPL",
        "copyleft",
        "This program is free software: you can redistribute it and/or modify it under the "
        "terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    LicenseNotice("GPL-2.0", "copyleft", "GNU General Public License, version 2"),
    LicenseNotice("GPL-3.0", "copyleft", "GNU General Public License, version 3"),
    LicenseNotice("LGPL", "copyleft", "GNU Lesser General Public License"),
    LicenseNotice(
        "MPL-2.0",
        "copyleft",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    LicenseNotice("CC-BY-NC-4.0", "non-commercial", "Licensed under CC BY-NC 4.0"),
    LicenseNotice(
        "CC-BY-NC-4.0",
        "non-commercial",
        "Creative Commons Attribution-NonCommercial 4.0",
    ),
    LicenseNotice(
        "CC-BY-NC-SA-4.0", "non-commercial", "Licensed under CC BY-NC-SA 4.0"
    ),
    LicenseNotice("All-Rights-Reserved", "proprietary", "All rights reserved"),
)
