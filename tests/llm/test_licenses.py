"""Test licence detection from text and licence inheritance from parent directories.

All files, authors and notices are synthetic test data.
"""

from __future__ import annotations

import math
import re
import textwrap
from collections import Counter

import pytest

from tallyhouse.llm import licenses
from tallyhouse.llm.license_templates import SEE_LICENSE_FILE, build_standard_templates
from tallyhouse.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    prose,
    add_conflicting_columns,
)
from tests.support import to_multiset, make_df

MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def files(spark, rows):
    schema = {"doc_id": "bigint", "repo": "string", "path": "string", "text": "string"}
    return add_conflicting_columns(make_df(spark, rows, **schema))


def scan_texts(spark, texts, filename="file.txt", **options):
    rows = [
        (doc_id, f"repo{doc_id}", filename, text) for doc_id, text in enumerate(texts)
    ]
    return collect_sorted_by_id(scan_licenses(files(spark, rows), **options))


def test_detects_every_template_in_comment_after_copyright_line(spark):
    names, template_texts = zip(*build_standard_templates())
    comments = (
        textwrap.indent(textwrap.fill(" ".join(text.split())), " * ")
        for text in template_texts
    )
    sources = [
        f"/*\n * Copyright 2020 Ann Example\n *\n{text}\n */\nint x;"
        for text in comments
    ]
    assert (
        tuple(row.license or SEE_LICENSE_FILE for row in scan_texts(spark, sources))
        == names
    )


def test_multi_license_file_resolves_to_first_full_license_text(spark):
    templates = {
        name: " ".join(text.split())
        for name, text in reversed(build_standard_templates())
    }
    mit, bsd2, bsd3 = (
        templates[name] for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause")
    )
    clause_pattern = re.compile(" (?=Redistributions|Neither|This software)")
    bsd2 = clause_pattern.sub("\n\n* ", bsd2)
    bsd3 = clause_pattern.sub("\n\n* ", bsd3)
    bundles = [
        [APACHE, mit, bsd3],
        ["Copyright 2020 Ann Example", bsd3, bsd2, mit],
        [bsd2, bsd3],
    ]
    actual = scan_texts(spark, ["\n\n".join(bundle) for bundle in bundles], "LICENSE")
    assert [row.license for row in actual] == ["MIT", "BSD-3-Clause", "BSD-2-Clause"]


def test_detects_notices_at_any_position_and_ignores_incidental_mentions(spark):
    expected = {
        f"{prose(1, 30_000)}\n{MIT}\n{prose(2, 50)}": "MIT",
        f"{prose(3, 40)} Licensed under CC BY-NC 4.0. {prose(4, 40)}": "CC-BY-NC-4.0",
        "This work is licenced under the GNU General Public Licence, version 2.": "GPL-2.0",
        f"Copyright 2020 Example Ltd. All rights reserved.\n{APACHE}": "Apache-2.0",
        "Copyright 2020 Example Ltd. All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "They studied at MIT and lost their driving license under the bed.": None,
    } | dict.fromkeys(EDGE_CASE_TEXTS)
    assert [row.license for row in scan_texts(spark, list(expected))] == list(
        expected.values()
    )


def test_parses_version_with_or_without_leading_space(spark):
    versions = {
        "v1.0": "EPL-1.0",
        "v2.0": "EPL-2.0",
        "- v 2.0": "EPL-2.0",
        "v. 1.0": "EPL-1.0",
    }
    actual = scan_texts(
        spark, [f"Licensed under the Eclipse Public License {v}" for v in versions]
    )
    assert [row.license for row in actual] == list(versions.values())


def test_detects_short_identifiers_and_full_names(spark):
    cc_prefix = "This page is licensed under a Creative Commons Attribution"
    expected = {
        "// SPDX-License-Identifier: GPL-3.0-or-later": "GPL-3.0",
        "/* SPDX-License-Identifier: LGPL-2.1-only */": "LGPL-2.1",
        "# Licensed under the GPLv2.": "GPL-2.0",
        "Author: Ann Example\nLicense: MIT": "MIT",
        f"{cc_prefix} 4.0 International License.": "CC-BY-4.0",
        f"{cc_prefix}-NonCommercial 4.0 International License.": "CC-BY-NC-4.0",
        f"{cc_prefix}-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
    }
    assert [row.license for row in scan_texts(spark, list(expected))] == list(
        expected.values()
    )


def test_unknown_license_is_not_classified_as_all_rights_reserved(spark):
    notice = "Copyright 2020 Example Ltd. All rights reserved."
    texts = [
        notice,
        f"{notice}\n\nAnyone is granted leave to hum this code on Tuesdays.",
    ]
    actual = [(row.license, row.cosine) for row in scan_texts(spark, texts, "LICENSE")]
    assert actual == [("LicenseRef-All-Rights-Reserved", 1.0), ("NOASSERTION", None)]


def test_cosine_similarity_matches_reference_tfidf(spark):
    templates = [
        ("A", "red green red blue"),
        ("A", "red pink"),
        ("B", "green grey black black"),
    ]
    texts = ["red green blue", "black grey black new", "pink red red"]

    def count_terms(text):
        words = re.findall(r"\w+", text)
        return Counter([*words, *zip(words, words[1:])])

    def compute_tfidf(text):
        weights = {}
        for term, count in count_terms(text).items():
            doc_freq = len(
                {name for name, template in templates if term in count_terms(template)}
            )
            weights[term] = (1 + math.log(count)) * (1 + math.log(3 / (doc_freq + 1)))
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    actual = scan_texts(spark, texts, "LICENSE", templates=templates, min_cosine=0.01)
    for row, vector in zip(actual, map(compute_tfidf, texts), strict=True):
        cosine, name = max(
            (
                sum(
                    weight * vector.get(term, 0)
                    for term, weight in compute_tfidf(template).items()
                ),
                name,
            )
            for name, template in templates
        )
        assert (row.license, row.cosine) == (name, pytest.approx(cosine))


def test_files_inherit_from_nearest_license_file(spark, as_if_large):
    from_root = ("MIT", "LICENSE", "inherited")
    cases = [
        ("r", "LICENSE", MIT, "MIT", "LICENSE", "license_file"),
        ("r", "a/b/c/deep.py", None, *from_root),
        ("r", "a/license.py", "", *from_root),
        (
            "r",
            "a/see.py",
            "# All rights reserved.\n# See the LICENSE file for details",
            *from_root,
        ),
        ("r", "a/own.py", f"# {APACHE}", "Apache-2.0", "a/own.py", "header"),
        (
            "r",
            "a/tag.py",
            "# SPDX-License-Identifier: Hum",
            "NOASSERTION",
            "a/tag.py",
            "header",
        ),
        (
            "r",
            "lib/COPYING.txt",
            APACHE,
            "Apache-2.0",
            "lib/COPYING.txt",
            "license_file",
        ),
        ("r", "lib/LICENCE", APACHE, "Apache-2.0", "lib/LICENCE", "license_file"),
        ("r", "./lib//x/y.c", "", "Apache-2.0", "lib/COPYING.txt", "inherited"),
        ("r", "library/y.c", "", *from_root),
        ("r", "odd/LICENSE", None, "NOASSERTION", "odd/LICENSE", "license_file"),
        ("r", "odd/z.c", "", "NOASSERTION", "odd/LICENSE", "inherited"),
        ("r", None, "", None, None, "none"),
        ("other", "lib/y.c", "", None, None, "none"),
        (None, "LICENSE", MIT, "MIT", "LICENSE", "license_file"),
        (None, "y.c", "", *from_root),
        *[("r", "hot/same.c", "", *from_root)] * 40,
    ]
    scanned_df = scan_licenses(files(spark, [(None, *case[:3]) for case in cases]))
    actual_df = scanned_df.select("repo", "path", "license", "declared_in", "origin")
    assert to_multiset(actual_df) == to_multiset(case[:2] + case[3:] for case in cases)


def test_plans_have_no_python_udfs_and_empty_input_returns_no_rows(spark, monkeypatch):
    original_store, stage_dfs = licenses.store, []
    monkeypatch.setattr(
        licenses, "store", lambda df: stage_dfs.append(df) or original_store(df)
    )
    stage_dfs.append(scan_licenses(files(spark, [(1, "r", "LICENSE", MIT)])))
    for stage_df in stage_dfs:
        assert not re.search(
            "Python|Pandas|Arrow|RDD", stage_df._jdf.queryExecution().toString()
        )
    assert scan_licenses(files(spark, [])).isEmpty()
