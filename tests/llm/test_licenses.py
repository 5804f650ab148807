"""The notices are synthetic test data based on the licenses' standard wording."""

import random

from cohortcast.llm.license_rules import LICENSE_NAMES, Rule
from cohortcast.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, collect_column_by_id, make_documents_df

BSD_PERMISSION_HEADER = """ * Copyright (c) 2019 Some Body.
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE_CLAUSE = " * 1. Redistributions of source code must retain the above\n *    copyright notice.\n"
BSD_BINARY_CLAUSE = " * 2. Redistributions in binary form must\n *    reproduce the above copyright notice.\n"
BSD_ADVERTISING_CLAUSE = """ * 3. All advertising materials mentioning features or use of this software must display the
 *    following acknowledgement: This product includes software developed by Some Body.
"""
BSD_ENDORSEMENT_CLAUSE = " * 4. The name may not be used to endorse or promote products\n *    derived from this software.\n"
BSD_DISCLAIMER = ' *\n * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS".\n'
MIT = """# Permission is hereby granted, free of charge, to any person
# obtaining a copy of this software, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all copies.
"""
APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0

Software distributed under the License is distributed on an "AS IS" BASIS. See the License for the specific language.
"""
RIGHTS_RESERVED_NOTICE = "Copyright 2020 Acme. All rights reserved.\n"
SPDX_PREFIX = "// SPDX-License-Identifier:"


def verdicts(spark, texts) -> list[tuple[list[str], str]]:
    rows = scan_licenses(make_documents_df(spark, texts)).collect()
    return [(row.licenses, row.license_category) for row in sorted(rows)]


def test_detects_short_notices_across_spelling_variants(spark):
    cases = {
        "Some words\nReleased under the MIT License.\nMore words.": ["MIT"],
        "LICENCED   UNDER THE\nAPACHE LICENCE, VERSION 2.0 (the 'Licence')": [
            "Apache-2.0"
        ],
        "This work is licensed under the GNU General Public License, version 3.": [
            "GPL-3.0-only"
        ],
        "// SPDX-License-Identifier: GPL-2.0+": ["GPL-2.0-or-later"],
        "// SPDX-License-Identifier: MIT\nimport this": ["MIT"],
        "Distributed under GPLv2.": ["GPL-2.0-only"],
        "Released under the GPL.": ["GPL"],
        "You can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as"
        " published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any"
        " later version.": ["LGPL-2.1-or-later"],
        "This form is subject to the terms of the Mozilla Public License, v. 2.0.": [
            "MPL-2.0"
        ],
        "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
        "Available under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 licence.": [
            "CC-BY-NC-SA-3.0"
        ],
        "License: CC-BY": ["CC-BY"],
        "This text is in the public domain.": ["Public-Domain"],
        "© 2020 Some Body. All rights reserved.": ["All-Rights-Reserved"],
        "© 2020 Some Body. All rights reserved. Licensed under the MIT License.": [
            "MIT"
        ],
    }
    assert collect_column_by_id(
        scan_licenses(make_documents_df(spark, cases)), "licenses"
    ) == list(cases.values())


def test_sentence_order_determines_license(spark):
    cases = {
        BSD_PERMISSION_HEADER
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_DISCLAIMER: ["BSD-2-Clause"],
        BSD_PERMISSION_HEADER
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE
        + BSD_DISCLAIMER: ["BSD-3-Clause"],
        BSD_PERMISSION_HEADER
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ADVERTISING_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE
        + BSD_DISCLAIMER: ["BSD-4-Clause"],
        MIT
        + BSD_PERMISSION_HEADER
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_DISCLAIMER
        + MIT: ["MIT", "BSD-2-Clause"],
        MIT.replace("notice shall", "notice (including the next paragraph) shall"): [
            "MIT"
        ],
        BSD_PERMISSION_HEADER
        + BSD_BINARY_CLAUSE
        + BSD_SOURCE_CLAUSE
        + BSD_DISCLAIMER: ["All-Rights-Reserved"],
        BSD_PERMISSION_HEADER
        + BSD_SOURCE_CLAUSE
        + "You owe us a beer. "
        + BSD_BINARY_CLAUSE
        + BSD_DISCLAIMER: ["All-Rights-Reserved"],
    }
    scanned_df = scan_licenses(make_documents_df(spark, cases))
    assert collect_column_by_id(scanned_df, "licenses") == list(cases.values())
    expected = "copyright all_rights_reserved bsd_permission bsd_source bsd_binary as_is".split()
    assert collect_column_by_id(scanned_df, "license_sentences")[0] == expected


def test_abbreviations_initials_and_clause_letters_do_not_split_sentences(spark):
    holders = (
        "Some Body, Inc. and its staff",
        "Body Co. Ltd. or others",
        "J. R. Body Jr. alone",
    )
    texts = [
        BSD_PERMISSION_HEADER
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_ENDORSEMENT_CLAUSE.replace("name", f"name of {holder}")
        for holder in holders
    ]
    texts.append(
        BSD_PERMISSION_HEADER
        + BSD_SOURCE_CLAUSE.replace("1.", "a.")
        + BSD_BINARY_CLAUSE.replace("2.", "b.")
        + BSD_ENDORSEMENT_CLAUSE.replace("4.", "c.")
    )
    assert collect_column_by_id(
        scan_licenses(make_documents_df(spark, texts)), "licenses"
    ) == [["BSD-3-Clause"]] * len(texts)


def test_detects_full_license_text_from_opening_sentences(spark):
    gnu_template = """GNU {}\n Version {}\n\n Copyright (C) 2007 Free Software Foundation, Inc. <address>
 Everyone is permitted to copy and distribute verbatim copies\n of this license document."""
    isc_template = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted{}.\n\nTHE SOFTWARE IS PROVIDED "AS IS"."""
    apache_title = "Apache License\n Version 2.0, January 2004\n\n"
    cases = {
        apache_title
        + "TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION": [
            "Apache-2.0"
        ],
        apache_title + "That was its title.": [],
        gnu_template.format("LESSER GENERAL PUBLIC LICENSE", "3, 29 June 2007"): [
            "LGPL-3.0"
        ],
        gnu_template.format("GENERAL PUBLIC LICENSE", "2, June 1991"): ["GPL-2.0"],
        gnu_template.format("Free Documentation License", "1.3, 3 November 2008"): [
            "GFDL-1.3"
        ],
        isc_template.format(
            ", provided that this permission notice appear in all copies"
        ): ["ISC"],
        isc_template.format(""): ["0BSD"],
        "Permission is granted to anyone to use this software for any purpose, with these restrictions:\n\n"
        "1. The origin of this software must not be misrepresented.": ["Zlib"],
    }
    assert collect_column_by_id(
        scan_licenses(make_documents_df(spark, cases)), "licenses"
    ) == list(cases.values())


def test_all_rights_reserved_within_license_notice_is_not_proprietary(spark):
    notice = """The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License").
You may obtain a copy of the License at its address.

Software distributed under the License is distributed on an "AS IS" basis. See the License for the specific language.

The Original Code is Something. The Initial Developer of the Original Code is Some Body.
Portions created by Some Body are Copyright (C) 1999 Some Body. All Rights Reserved."""
    assert collect_column_by_id(
        scan_licenses(make_documents_df(spark, [notice])), "licenses"
    ) == [["MPL-1.1"]]


def test_handles_any_number_of_copyright_holders(spark):
    cases = {
        MIT: (["MIT"], "permissive"),
        BSD_PERMISSION_HEADER
        + BSD_SOURCE_CLAUSE
        + BSD_BINARY_CLAUSE
        + BSD_DISCLAIMER: (["BSD-2-Clause"], "permissive"),
        "": (["All-Rights-Reserved"], "proprietary"),
        "The next part is by others.\n"
        + MIT: (["All-Rights-Reserved", "MIT"], "proprietary"),
    }
    copyright_lines = [
        f"Copyright 2019 Holder {i}. All rights reserved.\n" for i in range(5000)
    ]
    texts = [
        "".join(copyright_lines[:n]) + notice
        for n in (8, 9, 20, 5000)
        for notice in cases
    ]
    rows = scan_licenses(make_documents_df(spark, texts)).orderBy("doc_id").collect()
    assert [(row.licenses, row.license_category) for row in rows] == list(
        cases.values()
    ) * 4


def test_selects_most_restrictive_license_and_ignores_incidental_mentions(spark):
    cases = {
        "Released under the MIT License. Pictures are licensed under CC BY-ND 4.0.": (
            "CC-BY-ND-4.0",
            "restricted",
        ),
        "This is not licensed under the MIT License.": (None, "unknown"),
        "Licensed under terms of our own.": (None, "unknown"),
        BSD_SOURCE_CLAUSE: (None, "unknown"),
        "Copyright 2001 Some Body.": (None, "none"),
        "Er kam mit. The Apache fought for their rights, and studied under MIT teachers.": (
            None,
            "none",
        ),
        **dict.fromkeys(EDGE_CASE_TEXTS, (None, "none")),
    }
    rows = scan_licenses(make_documents_df(spark, cases)).orderBy("doc_id").collect()
    assert [(row.license, row.license_category) for row in rows] == list(cases.values())


def test_earlier_rule_consumes_matched_sentences_at_end_of_long_text(spark):
    rules = [
        Rule("Both", "restricted", "grant:MIT copyright? grant:ISC"),
        Rule("One", "permissive", "grant:MIT"),
    ]
    text = (
        "Nothing here. " * 20_000
        + "Released under the MIT License. Released under the ISC License."
    )
    assert collect_column_by_id(
        scan_licenses(make_documents_df(spark, [text]), rules), "licenses"
    ) == [["Both"]]


def test_detects_every_license_in_spdx_expressions_and_lists(spark):
    cases = {
        f"{SPDX_PREFIX} MIT AND GPL-3.0-only": (["MIT", "GPL-3.0-only"], "copyleft"),
        f"{SPDX_PREFIX} (MIT OR Apache-2.0) AND (LGPL-2.1+) */ x": (
            ["MIT", "Apache-2.0", "LGPL-2.1-or-later"],
            "weak_copyleft",
        ),
        f"{SPDX_PREFIX} GPL-2.0 WITH Linux-syscall-note\n{RIGHTS_RESERVED_NOTICE}": (
            ["GPL-2.0-only"],
            "copyleft",
        ),
        f"{SPDX_PREFIX} MIT AND LicenseRef-Our-Own": (
            ["MIT", "NOASSERTION"],
            "unknown",
        ),
        f"{SPDX_PREFIX} MIT\nand then\n{SPDX_PREFIX} SSPL-1.0": (
            ["MIT", "SSPL"],
            "restricted",
        ),
        "Licensed under MIT, Apache-2.0 or GPLv3.": (
            ["MIT", "Apache-2.0", "GPL-3.0-only"],
            "copyleft",
        ),
        "Dual licensed under the MIT and GPL licenses.": (["MIT", "GPL"], "copyleft"),
        "Released under MIT-0 or, at your option, under the 0BSD license.": (
            ["MIT-0", "0BSD"],
            "permissive",
        ),
        **{
            f"{SPDX_PREFIX} {name}": ([name], category)
            for name, (category, _) in LICENSE_NAMES.items()
        },
    }
    assert verdicts(spark, cases) == list(cases.values())


def test_negated_grant_does_not_declare_license(spark):
    negations = (
        "This file isn't licensed",
        "It isn’t currently available",
        "It was never released",
        "It may not be distributed",
        "It cannot be copied, modified or distributed",
        "It is no longer published",
        "It is neither licensed nor released",
        "No part of this file may be used",
    )
    cases = {
        **{
            f"{negation} under the MIT License or the GPL.": ([], "unknown")
            for negation in negations
        },
        f"Not licensed under the MIT License. {RIGHTS_RESERVED_NOTICE}": (
            ["All-Rights-Reserved"],
            "proprietary",
        ),
        "It is not licensed under the MIT License but under the GPL.": (
            ["GPL"],
            "copyleft",
        ),
        "It is not only released under the GPL.": (["GPL"], "copyleft"),
        "It is not finished, and is released under the GPL.": (["GPL"], "copyleft"),
    }
    assert verdicts(spark, cases) == list(cases.values())


def test_all_rights_reserved_attaches_to_preceding_or_following_notice(spark):
    cases = {
        f"Licensed under the MIT License. {RIGHTS_RESERVED_NOTICE}": (
            ["MIT"],
            "permissive",
        ),
        f"{RIGHTS_RESERVED_NOTICE}Author: Jo.\n{APACHE_HEADER}": (
            ["Apache-2.0"],
            "permissive",
        ),
        f"{APACHE_HEADER}\n * Written by Jo.\n{RIGHTS_RESERVED_NOTICE}": (
            ["Apache-2.0"],
            "permissive",
        ),
        f"{RIGHTS_RESERVED_NOTICE}This file is part of Something.\nReleased under the GPL.": (
            ["GPL"],
            "copyleft",
        ),
        f"{MIT}{BSD_DISCLAIMER}IN NO EVENT SHALL WE BE LIABLE.\n{RIGHTS_RESERVED_NOTICE}": (
            ["MIT"],
            "permissive",
        ),
        f"{MIT}The pictures are by others. {RIGHTS_RESERVED_NOTICE}": (
            ["MIT", "All-Rights-Reserved"],
            "proprietary",
        ),
    }
    assert verdicts(spark, cases) == list(cases.values())


def test_additional_condition_marks_open_license_as_restricted(spark):
    hpnd_template = "Permission to use, copy, modify, and distribute this software and its documentation for {} is granted."
    restrictions = (
        "For non-commercial use only.",
        "Free for personal and noncommercial research purposes only.",
        "It may be used solely for non-profit purposes.",
        "Commercial use of this text is strictly prohibited.",
        "It can't be used for commercial purposes.",
        "Not for commercial use.",
    )
    cases = {
        **{
            f"Released under the MIT License. {restriction}": (
                ["MIT", "Non-Commercial"],
                "restricted",
            )
            for restriction in restrictions
        },
        **dict.fromkeys(restrictions, (["Non-Commercial"], "restricted")),
        "Licensed under Apache 2.0 with the Commons Clause.": (
            ["Apache-2.0", "Commons-Clause"],
            "restricted",
        ),
        f"{RIGHTS_RESERVED_NOTICE}{MIT}The Software shall be used for Good, not Evil.\n{BSD_DISCLAIMER}": (
            ["JSON"],
            "restricted",
        ),
        hpnd_template.format("educational, research and not-for-profit purposes"): (
            ["HPND", "Non-Commercial"],
            "restricted",
        ),
        hpnd_template.format("non-commercial or commercial purposes"): (
            ["HPND"],
            "permissive",
        ),
        f"{RIGHTS_RESERVED_NOTICE}{restrictions[0]}": (
            ["All-Rights-Reserved", "Non-Commercial"],
            "proprietary",
        ),
        "Released under the MIT License, for commercial and non-commercial use.": (
            ["MIT"],
            "permissive",
        ),
        "Released under the MIT License, not only for non-commercial use.": (
            ["MIT"],
            "permissive",
        ),
        "In the House of Commons, clause 3 on commercial use is popular.": ([], "none"),
    }
    assert (
        verdicts(spark, cases)
        == list(cases.values())
        == list(map(brute_force.licenses, cases))
    )


def test_copying_prohibition_or_confidentiality_notice_marks_text_as_proprietary(spark):
    notices = (
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "Unauthorised use or reproduction is forbidden.",
        "/* Proprietary and confidential */",
        "This source code is the confidential and proprietary information of Acme.",
        "No part of this book may be reproduced in any form without the prior written consent of the publisher.",
        "This article may not be republished without our permission.",
    )
    cases = {
        **dict.fromkeys(notices, (["Proprietary"], "proprietary")),
        f"{MIT}{notices[0]}": (["MIT", "Proprietary"], "proprietary"),
        f"{MIT}No part of this file may be copied except according to those terms.": (
            ["MIT"],
            "permissive",
        ),
        "They lost proprietary and confidential papers. Unauthorized parking is prohibited.": (
            [],
            "none",
        ),
    }
    assert (
        verdicts(spark, cases)
        == list(cases.values())
        == list(map(brute_force.licenses, cases))
    )


def test_scan_matches_brute_force_on_random_notices(spark):
    rng = random.Random(1)
    fragments = [
        BSD_PERMISSION_HEADER + BSD_SOURCE_CLAUSE + BSD_BINARY_CLAUSE,
        BSD_PERMISSION_HEADER,
        BSD_SOURCE_CLAUSE,
        BSD_ADVERTISING_CLAUSE,
        BSD_ENDORSEMENT_CLAUSE,
        BSD_DISCLAIMER,
        MIT,
        APACHE_HEADER,
        RIGHTS_RESERVED_NOTICE,
    ]
    fragments += [
        "Author: Jo.",
        "Nothing here.",
        "2.",
        "See the LICENSE file.",
        "Our licence is ours.",
        "© 2020 A",
    ]
    names = [
        "the MIT License",
        "MIT",
        "MIT-0",
        "GPLv2",
        "GPL-3.0+",
        "CC BY-NC 4.0",
        "the ISC licence",
        "our terms",
    ]

    def generate_fragment() -> str:
        license_list = rng.choice([", ", " or ", " and under "]).join(
            rng.sample(names, rng.randint(1, 3))
        )
        verb = rng.choice(["is", "is", "isn't", "may not be", "is not only"])
        spdx_expr = rng.choice([" AND ", " or ", " WITH "]).join(
            rng.sample([*LICENSE_NAMES, "Own-1.0", "Font-exception"], 2)
        )
        return rng.choice(
            [
                *fragments,
                *[f"It {verb} released under {license_list}."] * 4,
                f"{SPDX_PREFIX} {spdx_expr}",
            ]
        )

    texts = [
        rng.choice([" ", "\n", "\n\n"]).join(
            generate_fragment() for _ in range(rng.randint(1, 6))
        )
        for _ in range(300)
    ]
    expected = list(map(brute_force.licenses, [*texts, *EDGE_CASE_TEXTS]))
    assert verdicts(spark, [*texts, *EDGE_CASE_TEXTS]) == expected
    assert len({category for _, category in expected}) >= 7
