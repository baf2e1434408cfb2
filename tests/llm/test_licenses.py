"""Tests for license matching and inheritance. All copyright holders are fictional."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import pairwise
from textwrap import fill, indent

import pytest

from queueframe.llm.license_templates import ALL_RIGHTS_RESERVED, FULL_TEXTS, NOTICES
from queueframe.llm.licenses import UNKNOWN_LICENSE, scan_licenses
from tests.llm.texts import prose, with_clashing_columns
from tests.support import frame, collect_rows

FILES_SCHEMA = "path string, text string"
SPDX_TAGS = [
    "BUSL-1.1",
    "EPL-2.0",
    "UNLICENSED",
    "GPL-2.0-or-later",
    "(MIT OR Apache-2.0)",
]


def get_longest_notice(spdx: str) -> str:
    return max((notice for name, notice in NOTICES if name == spdx), key=len)


def make_license_header(spdx: str) -> str:
    return indent(
        f"Copyright (c) 2020 Example Ltd. All rights reserved.\n\n{fill(get_longest_notice(spdx), 76)}\n",
        "# ",
    )


def test_detects_each_notice_anywhere_in_text(spark):
    texts = [(spdx, f"{prose(1)}\n{notice}\n{prose(2)}") for spdx, notice in NOTICES]
    header_licenses = ("MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0")
    texts += [(spdx, make_license_header(spdx) + prose(3)) for spdx in header_licenses]
    texts += [
        ("MIT", f"{prose(4)}. Released under the MIT licence. {prose(5)}"),
        (
            "CC-BY-NC-4.0",
            prose(6, 300_000).replace(" ka ", "\n") + "\nLicensed under CC BY-NC 4.0.",
        ),
        (
            ALL_RIGHTS_RESERVED,
            "The warranty ended.\n" * 20_000 + "All rights reserved.",
        ),
        (
            None,
            "She lost her driving license and asked for permission to walk under the bridge.",
        ),
        (None, ""),
        (None, None),
    ]
    files_df = frame(
        spark,
        [(f"{n}.txt", text, spdx) for n, (spdx, text) in enumerate(texts)],
        f"{FILES_SCHEMA}, wanted string",
    )
    results = scan_licenses(files_df).collect()
    assert len(results) == len(texts)
    assert [row for row in results if row.license != row.wanted] == []


def reference_license_match(text, templates, min_cosine):
    """Return the closest template's SPDX ID and TF-IDF cosine similarity, or None if below `min_cosine`."""

    def count_terms(content):
        words = re.findall(r"\w+", content)
        return Counter([*words, *pairwise(words)])

    def vectorize(content):
        doc_freq = Counter(
            term for _, template in templates for term in count_terms(template)
        )
        idf = {
            term: 1 + math.log((1 + len(templates)) / (1 + doc_freq[term]))
            for term in count_terms(content)
        }
        return {
            term: (1 + math.log(count)) * idf[term]
            for term, count in count_terms(content).items()
        }

    def cosine_similarity(left, right):
        dot_product = sum(weight * right.get(term, 0) for term, weight in left.items())
        return round(
            dot_product / (math.hypot(*left.values()) * math.hypot(*right.values())), 9
        )

    neg_cosine, spdx = min(
        (-cosine_similarity(vectorize(text), vectorize(template)), spdx)
        for spdx, template in templates
    )
    return (spdx, -neg_cosine) if -neg_cosine >= min_cosine else None


def test_scores_and_inheritance_match_reference_on_random_directory_tree(spark):
    rng = random.Random(4)
    words = "copy sell keep share use change give take and or".split()

    def make_notice():
        return " ".join(["license", *rng.choices(words, k=rng.randint(2, 9))])

    def make_path(name):
        return "/".join([*rng.choices(["a", "ab", "b"], k=rng.randrange(4)), name])

    templates = [(spdx, make_notice()) for spdx in "AABCD"]
    texts = {
        make_path(name): make_notice()
        for name in ["LICENSE", "COPYING"] * 8 + [f"{n}.c" for n in range(80)]
    }
    matches = {
        path: reference_license_match(text, templates, 0.4)
        for path, text in texts.items()
    }
    license_files = {
        path: matches[path] or (UNKNOWN_LICENSE, None)
        for path in texts
        if not path.endswith(".c")
    }
    expected = {}
    for path in texts:
        ancestor_licenses = [
            other for other in license_files if path.startswith(other[:-7])
        ]
        nearest = min(
            ancestor_licenses,
            key=lambda other: (-len(other), -(license_files[other][1] or 0), other),
            default=None,
        )
        license_path = path if matches[path] or path in license_files else nearest
        spdx, cosine = (
            license_files.get(license_path) or matches.get(license_path) or (None, None)
        )
        expected[path] = (spdx, pytest.approx(cosine), license_path)
    results = scan_licenses(
        frame(spark, texts.items(), FILES_SCHEMA), templates, min_cosine=0.4
    ).collect()
    assert {
        row.path: (row.license, row.cosine, row.license_path) for row in results
    } == expected
    assert {row.license for row in results} >= {UNKNOWN_LICENSE, "A", "B"}


def test_full_texts_spdx_tags_and_unknown_notices_are_not_misclassified(spark):
    # Mimic real-world copies: rewrap the lines, add a copyright holder and omit the appendix.
    license_texts = {
        spdx: fill(text.partition("END OF TERMS AND CONDITIONS")[0], 60)
        for spdx, text in FULL_TEXTS.items()
    }
    gpl_mention = "\nIt may be combined with code under the GNU General Public License, version 2.\nAll rights reserved.\n"
    cases = [
        ("LICENSE", make_license_header("MIT"), "MIT"),
        *(
            (
                f"{spdx}/COPYING",
                f"Copyright Example Ltd. All rights reserved.\n{license_texts[spdx]}",
                spdx,
            )
            for spdx in license_texts
        ),
        *(
            (f"{n}.c", f"/* SPDX-License-Identifier: {tag} */", tag)
            for n, tag in enumerate(SPDX_TAGS)
        ),
        ("gpl/LICENSE-GPL", FULL_TEXTS["GPL-2.0"], "GPL-2.0"),
        ("gpl/beside.c", "x", "GPL-2.0"),
        ("isc/ISC-LICENSE.txt", get_longest_notice("ISC"), "ISC"),
        ("isc/beside.c", "x", "ISC"),
        (
            "bundle/LICENSE",
            get_longest_notice("BSD-3-Clause")
            + FULL_TEXTS["GPL-2.0"]
            + FULL_TEXTS["MPL-2.0"],
            "BSD-3-Clause",
        ),
        ("old.c", "Licensed under the Apache License, Version 1.1.", UNKNOWN_LICENSE),
        ("old.txt", "Licensed under CC BY-SA 3.0.", UNKNOWN_LICENSE),
        (
            "own.c",
            "Copyright Example Ltd. All rights reserved.\nLicensed under our Terms of Business.",
            UNKNOWN_LICENSE,
        ),
        (
            "other/LICENSE",
            f"Example Public License\n{prose(1, 500)}{gpl_mention}{fill(prose(2, 500))}",
            UNKNOWN_LICENSE,
        ),
    ]
    results = scan_licenses(
        frame(spark, cases, f"{FILES_SCHEMA}, wanted string")
    ).collect()
    assert [row for row in results if row.license != row.wanted] == []


def test_non_english_templates_match_notices_and_license_files(spark):
    template = (
        "Dieses Werk darf frei weitergegeben werden. Jede Haftung ist ausgeschlossen."
    )
    notice = "\n\n".join([prose(1), fill(template, 45), prose(2)])
    files_df = frame(
        spark,
        [
            ("a/LICENSE", template),
            ("a/x", "x"),
            ("notice", notice),
            ("plain", prose(3)),
        ],
        FILES_SCHEMA,
    )
    result_df = scan_licenses(files_df, [("Frei", template), *NOTICES])
    expected = {
        ("a/LICENSE", "Frei"),
        ("a/x", "Frei"),
        ("notice", "Frei"),
        ("plain", None),
    }
    assert set(collect_rows(result_df, "path", "license")) == expected


def test_files_inherit_from_nearest_license_file(spark):
    cases = [
        ("LICENSE", get_longest_notice("MIT"), "MIT", "own", "LICENSE"),
        ("top.py", None, "MIT", "inherited", "LICENSE"),
        ("a/b/c/deep.py", "x", "Apache-2.0", "inherited", "a/b/LICENSE.md"),
        ("a/b/c/deep.py", "x", "Apache-2.0", "inherited", "a/b/LICENSE.md"),
        (
            "a/b/LICENSE.md",
            get_longest_notice("Apache-2.0"),
            "Apache-2.0",
            "own",
            "a/b/LICENSE.md",
        ),
        ("a/b/license.py", "x", "Apache-2.0", "inherited", "a/b/LICENSE.md"),
        ("a/b/own.c", make_license_header("GPL-3.0"), "GPL-3.0", "own", "a/b/own.c"),
        ("a/bb/beside.py", "x", "MIT", "inherited", "LICENSE"),
        ("odd/COPYING", "Ask us first.", UNKNOWN_LICENSE, "own", "odd/COPYING"),
        ("odd/x", "", UNKNOWN_LICENSE, "inherited", "odd/COPYING"),
        ("two/LICENSE-MIT", get_longest_notice("MIT"), "MIT", "own", "two/LICENSE-MIT"),
        (
            "two/LICENSE-APACHE",
            get_longest_notice("Apache-2.0"),
            "Apache-2.0",
            "own",
            "two/LICENSE-APACHE",
        ),
        ("two/x", "x", "Apache-2.0", "inherited", "two/LICENSE-APACHE"),
        (None, "x", None, None, None),
        (None, "Released under the MIT License.", "MIT", "own", None),
    ]
    result_df = scan_licenses(
        with_clashing_columns(frame(spark, [case[:2] for case in cases], FILES_SCHEMA))
    )
    expected = Counter(
        (path, *license_fields, "my directory") for path, _, *license_fields in cases
    )
    assert (
        collect_rows(
            result_df, "path", "license", "origin", "license_path", "directory"
        )
        == expected
    )


def test_output_columns_replace_input_columns_case_insensitively(spark):
    files_df = frame(
        spark,
        [("f", "Released under the MIT License.", "mine")],
        "path string, Text string, License string",
    )
    result_df = scan_licenses(files_df)
    assert result_df.columns == ["path", "license", "origin", "cosine", "license_path"]
    assert result_df.first().license == "MIT"


def test_empty_table_returns_no_rows(spark):
    assert scan_licenses(frame(spark, [], FILES_SCHEMA)).collect() == []


def test_duplicates_and_large_directory_do_not_skew_partitions(
    spark, nothing_is_small, not_adaptive
):
    files = [
        ("LICENSE", get_longest_notice("MIT")),
        *[("big/copy.c", make_license_header("GPL-2.0"))] * 100,
    ]
    files += [
        (path, "x") for n in range(100) for path in (f"big/{n}.c", f"{n % 20}/small.c")
    ]
    results = (
        scan_licenses(frame(spark, files, FILES_SCHEMA))
        .selectExpr("*", "spark_partition_id() AS task")
        .toArrow()
    )
    expected = {("MIT", "own"): 1, ("GPL-2.0", "own"): 100, ("MIT", "inherited"): 200}
    assert collect_rows(results, "license", "origin") == expected
    assert max(collect_rows(results, "task").values()) < 120
