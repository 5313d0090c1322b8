"""Templates for common licenses and their notices, written in ``token_automata`` markup."""

from typing import NamedTuple


class Template(NamedTuple):
    name: str
    label: str
    markup: str


# Phrases that identify a license anywhere in a document.
BASE_PHRASES = (
    Template("mit phrase", "mit", "under the mit license"),
    Template("apache phrase", "apache-2", "apache license version 2"),
    Template("cc-by-nc phrase", "cc-by-nc", "cc by nc"),
)

# Published grant and notice text for each license.
NOTICES = (
    Template(
        "mit grant",
        "mit",
        """[Copyright [(c)] <holder:12>] Permission is hereby granted, free of charge, to any person obtaining a copy of
        <the work:12> to deal in the <work:3> without restriction, including without limitation the rights to use, copy,
        modify, merge, publish, distribute, sublicense, and/or sell copies""",
    ),
    Template(
        "apache notice",
        "apache-2",
        """[Copyright <holder:12>] Licensed [to <licensor:40>] under the Apache Licence|License, [Version] 2.0
        [(the "License"); you may not use this <file:2> except in compliance with the License.]""",
    ),
    Template(
        "bsd grant",
        "bsd",
        """Redistribution and use [of <the work:6>] in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met""",
    ),
    Template(
        "isc grant",
        "isc",
        """Permission to use, copy, modify, and[/or] distribute this <software:3> for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
    ),
    Template(
        "mpl notice",
        "mpl-2",
        "[This Source Code Form is] subject to the terms of the Mozilla Public License, v|version 2.0",
    ),
    *(
        Template(
            f"{label} notice",
            label,
            f"""[you can redistribute it and/or modify it] under [the terms of] the GNU {kind} General Public
            Licence|License [as published by the Free Software Foundation,] [either] version {version}""",
        )
        for label, kind, version in [
            ("gpl-2", "", "2"),
            ("gpl-3", "", "3"),
            ("lgpl-2.1", "Lesser", "2.1"),
            ("lgpl-3", "Lesser", "3"),
            ("agpl-3", "Affero", "3"),
        ]
    ),
    *(
        Template(
            f"{label} notice",
            label,
            f"[licensed under a|the] Creative Commons {terms} 2|3|4 0|5 [International|Unported] [Licence|License]",
        )
        for label, terms in [
            ("cc-by", "Attribution"),
            ("cc-by-sa", "Attribution-ShareAlike"),
            (
                "cc-by-nc",
                "Attribution-NonCommercial [ShareAlike|NoDerivatives|NoDerivs]",
            ),
        ]
    ),
    Template("cc0 dedication", "cc0", "CC0 1.0 [Universal] [Public Domain Dedication]"),
    Template(
        "reserved rights",
        "all-rights-reserved",
        "[Copyright <holder:12>] All rights reserved",
    ),
)
