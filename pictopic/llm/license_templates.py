"""Default phrase and notice templates for the license scan."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A text to match, ignoring case and punctuation. A ``min_score`` of 1 requires a word-for-word match."""

    label: str
    text: str
    min_score: float = 1.0


# Minimal phrases indicating that a text has license restrictions.
BASE_PHRASES = (
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("gpl", "General Public License"),
    LicenseTemplate("reserved", "All rights reserved"),
)

# License names can differ by a single word, so they require an exact match.
LICENSE_NAMES = (
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("apache-2.0", "Apache License, Version 2.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("gpl-2.0", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3.0", "GNU General Public License, version 3"),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("mit", "the MIT License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
)

# Opening words of standard notices, fuzzy-matched to allow word insertions, substitutions and deletions.
NOTICES = (
    LicenseTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
        "compliance with the License.",
        0.75,
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
        0.75,
    ),
    LicenseTemplate(
        "gnu",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
        0.75,
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
        0.75,
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the Software), to deal in the Software without restriction",
        0.75,
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
        0.75,
    ),
)

TEMPLATES = (*BASE_PHRASES, *LICENSE_NAMES, *NOTICES)
