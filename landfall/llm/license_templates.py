"""Templates for common license notices, and phrases that only mention a license.

In a template, ``[[ ... ]]`` is optional and ``<<name:n>>`` is a wildcard matching up to n words.
"""

# (label, phrase) pairs.
MENTIONS = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

# (label, name, version) of each GNU license.
_GNU_LICENSES = (
    ("gpl-2", "General Public License", "2"),
    ("gpl-3", "General Public License", "3"),
    ("lgpl-2.1", "Lesser General Public License", "2.1"),
    ("lgpl-3", "Lesser General Public License", "3"),
    ("agpl-3", "Affero General Public License", "3"),
)
_GNU_NOTICES = (
    "[[This <<work:3>> is]] [[licensed]] under [[the terms of]] the GNU {name}, version {version}",
    """[[<<program:4>> is free software:]] you can redistribute it and/or modify it under the terms
    of the GNU {name} as published by the Free Software Foundation, [[either]] version {version}
    [[of the License]] [[or (at your option) any later version]]""",
)

# Short and long names of the Creative Commons licenses, and their versions.
_CC_LICENSES = (
    ("by", "Attribution"),
    ("by-sa", "Attribution-ShareAlike"),
    ("by-nd", "Attribution-NoDerivatives"),
    ("by-nc", "Attribution-NonCommercial"),
    ("by-nc-sa", "Attribution-NonCommercial-ShareAlike"),
    ("by-nc-nd", "Attribution-NonCommercial-NoDerivatives"),
)
_CC_VERSIONS = ("3.0", "4.0")

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met: <<bullet:1>>
    Redistributions of source code must retain the above copyright notice, this list of conditions
    and the following disclaimer. <<bullet:1>> Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the
    documentation and/or other materials provided with the distribution."""
_BSD_DISCLAIMER = 'THIS SOFTWARE IS PROVIDED [[BY <<holder:12>>]] "AS IS"'

# (label, template) pairs.
NOTICES = (
    (
        "mit",
        """[[MIT License]] [[Copyright <<holder:16>>]] Permission is hereby granted, free of charge,
        to any person obtaining a copy of <<software:12>> to deal in the <<software:2>> without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the <<software:2>>, and to permit persons to
        whom the <<software:3>> furnished to do so, subject to the following conditions:""",
    ),
    ("mit", "[[Released]] [[Licensed]] under [[the terms of]] the MIT License"),
    (
        "apache-2",
        """Licensed under the Apache License, Version 2.0 [[(the "License"); you may not use this
        <<file:2>> except in compliance with the License.]]""",
    ),
    ("bsd-2-clause", f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    (
        "bsd-3-clause",
        f"""{_BSD_CONDITIONS} <<bullet:1>> Neither the name of <<holder:12>> nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission. {_BSD_DISCLAIMER}""",
    ),
    (
        "isc",
        """Permission to use, copy, modify, and[[/or]] distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies.""",
    ),
    (
        "mpl-2",
        """This Source Code Form is subject to the terms of the Mozilla Public License,
        <<version:1>> 2.0.""",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("cc0", "CC0 1.0 [[Universal]] [[Public Domain Dedication]]"),
    ("all-rights-reserved", "[[Copyright <<holder:12>>]] All rights reserved."),
    *(
        (label, notice.format(name=name, version=version))
        for label, name, version in _GNU_LICENSES
        for notice in _GNU_NOTICES
    ),
    *(
        (
            f"cc-{short_name}",
            f"[[Licensed under <<article:1>>]] {name} {version} [[International]]",
        )
        for short_name, long_name in _CC_LICENSES
        for name in (f"CC {short_name}", f"Creative Commons {long_name}")
        for version in _CC_VERSIONS
    ),
)
