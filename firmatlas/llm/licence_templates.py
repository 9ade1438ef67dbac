"""Notice templates used to detect common licences."""

# (label, template text). Key phrases in double braces must match verbatim.
STANDARD_NOTICES = (
    ("mit", "Released under the {{MIT License}}."),
    ("mit", "Licensed under the {{MIT License}}."),
    (
        "mit",
        "{{Permission is hereby granted, free of charge}}, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software {{without restriction}}, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software",
    ),
    ("apache-2.0", "Licensed under the {{Apache License, Version 2.0}}"),
    ("apache-2.0", "Licensed under the {{Apache License 2.0}}"),
    (
        "bsd",
        "{{Redistribution and use in source and binary forms}}, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    (
        "bsd-3-clause",
        "nor the names of its contributors may be used to {{endorse or promote products}} derived from this "
        "software without specific prior written permission",
    ),
    (
        "isc",
        "{{Permission to use, copy, modify}}, and/or distribute this software for any {{purpose with or without fee}} "
        "is hereby granted, provided that the above {{copyright notice}} and this permission notice appear in all "
        "copies",
    ),
    (
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the {{Mozilla Public License}}, v. {{2.0}}.",
    ),
    (
        "unlicense",
        "This is {{free and unencumbered software}} released into the {{public domain}}.",
    ),
    ("cc0-1.0", "{{CC0 1.0}} Universal"),
    ("reserved", "{{All rights reserved}}."),
)

_GNU_LICENCES = (
    ("gpl-2.0", "GNU General Public License", "2"),
    ("gpl-3.0", "GNU General Public License", "3"),
    ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
    ("lgpl-3.0", "GNU Lesser General Public License", "3"),
    ("agpl-3.0", "GNU Affero General Public License", "3"),
)
_GNU_WORDINGS = (
    "licensed under the {{%s}}, {{version %s}}",
    "you can redistribute it and/or modify it under the terms of the {{%s}} as published by the Free Software "
    "Foundation, either {{version %s}} of the License",
)

_CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}

_SPDX_IDENTIFIERS = (
    "mit",
    "apache-2.0",
    "bsd-3-clause",
    "isc",
    "mpl-2.0",
    *(label for label, _, _ in _GNU_LICENCES),
)

TEMPLATES = (
    *STANDARD_NOTICES,
    *(
        (label, wording % (name, version))
        for label, name, version in _GNU_LICENCES
        for wording in _GNU_WORDINGS
    ),
    *(
        (f"cc-{code}-4.0", "Licensed under {{CC %s 4.0}}" % code)
        for code in _CREATIVE_COMMONS
    ),
    *(
        (
            f"cc-{code}-4.0",
            "licensed under a {{Creative Commons %s 4.0}} International License" % name,
        )
        for code, name in _CREATIVE_COMMONS.items()
    ),
    *(
        (label, "{{SPDX-License-Identifier: %s}}" % label)
        for label in _SPDX_IDENTIFIERS
    ),
)
