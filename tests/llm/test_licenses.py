from __future__ import annotations

import re
from collections import defaultdict
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest

from modelyard.llm import queries
from modelyard.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    STANDARD_TEMPLATES,
    SYSTEM_LICENSE_DIR,
    LicenseTemplate,
    load_full_text_templates,
)
from modelyard.llm.licenses import BandingConfig, find_matches, scan_licenses
from tests.llm import corpora
from tests.llm.corpora import random_text, table
from tests.support import (
    executed_plan,
    collect_by_key,
    records,
    read_table_rows,
    collect_sorted_tuples,
)

TEMPLATES = (*STANDARD_TEMPLATES, *load_full_text_templates())
LICENSE_TEXTS = {
    template.license: template.text for template in load_full_text_templates()
}
requires_license_texts = pytest.mark.skipif(
    len(LICENSE_TEXTS) < 13, reason="this system has no licence texts"
)

# Synthetic notices, mapped to the licenses they grant and the expected terms.
NOTICES = {
    "Copyright 2020 A. All rights reserved. Licensed under the MIT License.": "MIT permissive",
    "(c) 2020 A. All Rights Reserved.": f"{ALL_RIGHTS_RESERVED} proprietary",
    "Photo by A, CC BY-SA 2.0, via an archive": "CC-BY-SA-2.0 copyleft",
    "Creative Commons Attribution-NonCommercial 2.5": "CC-BY-NC-2.5 restricted",
    "GPLv3": "GPL-3.0 copyleft",
    "Name: tool\nLicence: LGPLv2.1+\nSize: 3": "LGPL-2.1 copyleft",
    "The tool is GPLv2 licensed and small": "GPL-2.0 copyleft",
    "# SPDX-License-Identifier: EPL-2.0": "EPL-2.0 copyleft",
    "This Form is subject to the terms of the Mozilla Public License, v. 2.0.": "MPL-2.0 copyleft",
    "you can modify it under the terms of the GNU Lesser General Public License as published by "
    "the Free Software Foundation; either version 2.1 of the License": "LGPL-2.1 copyleft",
    "Dual licensed under the MIT License or Apache-2.0": "Apache-2.0 MIT permissive",
}
MENTIONS = {
    "Some prefer the MIT License, while others defend GPLv3 and its aims.": [
        "GPL-3.0",
        "MIT",
    ],
    "Released under the GNU General Public License, version 4, once it exists": [],
    "Licensed under the Apache License, Version 2.5": [],
}


@cache
def shingles_of(text: str) -> list[tuple[str, str]]:
    normalized = re.sub(
        r"v(?=\d)|\bv\.? ?(?=\d)", " version ", text.lower().replace("licenc", "licens")
    )
    return list(pairwise(re.findall(r"[^\W_]*\d\.\d+|[^\W_]+", normalized)))


def brute_force_coverage(text: str, template: LicenseTemplate) -> float:
    """Compute template coverage by matching each passage at every position in the text."""
    text_shingles = shingles_of(text)
    template_shingles = shingles_of(template.text)
    positions = defaultdict(list)
    for position, shingle in enumerate(text_shingles):
        positions[shingle].append(position)
    if template.kind != "text":
        return float(
            any(
                text_shingles[i : i + len(template_shingles)] == template_shingles
                for i in positions[template_shingles[0]]
            )
        )
    n_passages = max(len(template_shingles) // 24, 1)
    n_matched = 0
    n_total = 0
    for start, stop in pairwise(
        i * len(template_shingles) // n_passages for i in range(n_passages + 1)
    ):
        passage_shingles = set(template_shingles[start:stop])
        match_counts = np.zeros(len(text_shingles) + 100, int)
        window_size = stop - start + 2 * (len(passage_shingles) // 5)
        for shingle in passage_shingles:
            match_counts[
                np.add.outer(positions[shingle], np.arange(window_size)).astype(int)
            ] += 1
        n_matched += match_counts.max() * (
            5 * match_counts.max() >= 4 * len(passage_shingles)
        )
        n_total += len(passage_shingles)
    return n_matched / n_total


def edited(text: str, step: int) -> str:
    """Substitute, delete or insert one word every `step` words."""
    edits = ["other", "", "{} more"]
    words = enumerate(text.split(), 1)
    return " ".join(
        word if i % step else edits[i // step % 3].format(word) for i, word in words
    )


def test_detects_every_template_at_varying_offsets(spark):
    cases = [(template, n) for template in STANDARD_TEMPLATES for n in (0, 1, 2, 7)]
    texts = {
        i: f"{random_text(i, n)} {'Released under' * (t.kind == 'name')} {t.text.upper()} {random_text(-i, n)}"
        for i, (t, n) in enumerate(cases)
    }
    result = collect_by_key(scan_licenses(table(spark, texts)), "doc_id")
    for i, (template, _) in enumerate(cases):
        assert (result[i]["licenses"], result[i]["terms"]) == (
            [template.license],
            template.terms,
        )
        assert result[i]["notices"][0]["containment"] == 1


def test_grants_require_matching_version_and_exclude_mentions(spark):
    texts = dict(enumerate([*NOTICES, *MENTIONS]))
    result = collect_by_key(scan_licenses(table(spark, texts), TEMPLATES), "text")
    for text, expected in NOTICES.items():
        assert [
            *result[text]["licenses"],
            result[text]["terms"],
        ] == expected.split(), text
    assert {text: result[text]["mentions"] for text in MENTIONS} == MENTIONS
    assert not any(
        result[text]["licenses"] or result[text]["terms"] for text in MENTIONS
    )


@requires_license_texts
def test_full_text_matches_only_its_own_license_even_when_edited(spark):
    full_texts = LICENSE_TEXTS | {
        "BSD-3-Clause": Path(SYSTEM_LICENSE_DIR, "BSD").read_text()
    }
    cases = [([name], text) for name, text in full_texts.items()]
    cases += [
        ([name], f"{random_text(1, 99)} {edited(text, 25)}")
        for name, text in full_texts.items()
    ]
    for names in (
        ["GPL-2.0", "LGPL-2.1"],
        ["GFDL-1.2", "GFDL-1.3"],
        ["Apache-2.0", "MPL-2.0"],
    ):
        cases.append((names, "\n".join(full_texts[name] for name in names)))
    texts = dict(enumerate(text for _, text in cases))
    result = records(scan_licenses(table(spark, texts), TEMPLATES).orderBy("doc_id"))
    assert [row["licenses"] for row in result] == [names for names, _ in cases]
    assert not any(row["terms"] == "proprietary" for row in result)
    assert not any(row["mentions"] for row in result[: len(full_texts)])


@requires_license_texts
def test_find_matches_agrees_with_brute_force_over_all_templates(spark):
    texts = [
        *NOTICES,
        *MENTIONS,
        LICENSE_TEXTS["LGPL-3.0"],
        LICENSE_TEXTS["GPL-2.0"][:12_000],
    ]
    texts += [
        edited(LICENSE_TEXTS["GFDL-1.2"], 30),
        *(edited(LICENSE_TEXTS["CC0-1.0"], n) for n in (6, 20)),
    ]
    expected = {
        (doc_id, template.license)
        for doc_id, text in enumerate(texts)
        for template in TEMPLATES
        if 2 * len(shingles_of(text)) >= len(set(shingles_of(template.text)))
        and brute_force_coverage(text, template) >= 0.5
    }
    matches_df = find_matches(table(spark, dict(enumerate(texts))), TEMPLATES)
    assert set(collect_sorted_tuples(matches_df.select("doc", "license"))) == expected


def test_containment_of_edited_notices_matches_brute_force(spark):
    words, texts = random_text(0, 41).split(), {}
    for step in range(3, 30):
        with_substitutions = [
            f"new{i}" if i % step == 2 else word for i, word in enumerate(words)
        ]
        with_deletions = [
            word for word in with_substitutions if not word.startswith("new")
        ]
        with_insertions = [
            f"new{i} {word}" if i % step == 2 else word for i, word in enumerate(words)
        ]
        for notice in (with_substitutions, with_deletions, with_insertions):
            texts[len(texts)] = (
                f"{random_text(step, step)} {' '.join(notice)} {random_text(99, 30)}"
            )
    texts[-1] = f" {random_text(7, 60)} ".join(
        " ".join(words[i : i + 11]) for i in range(0, 40, 10)
    )

    template = LicenseTemplate("Own", "restricted", " ".join(words))
    result = collect_by_key(scan_licenses(table(spark, texts), [template]), "doc_id")
    assert result.pop(-1)["licenses"] == []
    for doc_id, row in result.items():
        doc_words = texts[doc_id].split()
        containment = (
            len(set(zip(words, words[1:])) & set(zip(doc_words, doc_words[1:]))) / 40
        )
        assert [notice["containment"] for notice in row["notices"]] == [containment] * (
            containment >= 0.8
        )


def test_handles_edge_case_rows_and_multiple_licenses(spark):
    dual_text = f"Released under the\nMIT license. {random_text(0, 20_000)} CC BY-ND 4.0 All rights reserved"
    rows = [
        *corpora.with_edge_case_texts([]).items(),
        (None, dual_text),
        (100, dual_text),
        (100, dual_text),
        (100, "x"),
    ]
    result = records(
        scan_licenses(corpora.with_conflicting_columns(table(spark, rows)))
    )
    corpora.assert_columns_preserved(result, "terms")
    assert len(result) == len(rows)
    for row in result:
        expected = (["CC-BY-ND-4.0", "MIT"], "restricted")
        assert (row["licenses"], row["terms"]) == (
            expected if row["text"] == dual_text else ([], None)
        )


def test_handles_empty_input_and_rejects_invalid_templates(spark):
    assert scan_licenses(table(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 2 words"):
        scan_licenses(table(spark, []), [LicenseTemplate("X", "permissive", "one")])


def test_spdx_identifier_matches_only_its_license(spark):
    expected = {template.license: [template.license] for template in STANDARD_TEMPLATES}
    expected |= {
        "GPL-3.0-or-later": ["GPL-3.0"],
        "LGPL-2.1-only": ["LGPL-2.1"],
        "EPL-9.0": [],
    }
    texts = [
        f"// SPDX-License-Identifier: {tag}\n{random_text(0, 30)}" for tag in expected
    ]
    result = collect_by_key(
        scan_licenses(table(spark, dict(enumerate(texts)))), "doc_id"
    )
    assert {tag: result[i]["licenses"] for i, tag in enumerate(expected)} == expected


@pytest.mark.parametrize("piece", [1, 2, 3])
def test_banding_bounds_false_negative_rate(piece):
    banding = BandingConfig()
    assert (1 - (piece / banding.window) ** banding.rows) ** banding.n_bands(
        piece
    ) <= 1e-6


def test_job_detects_declared_licenses_without_python_udfs(spark, sample_dir):
    license_phrases = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    licenses_df = queries.document_licenses(spark, sample_dir)
    result = collect_by_key(licenses_df, "doc_id")
    for row in read_table_rows(sample_dir, "documents"):
        expected = [
            name
            for name, phrase in license_phrases.items()
            if phrase in " ".join(row["text"].split())
        ]
        assert result[row["doc_id"]]["licenses"] == expected
    assert not any(
        operator in executed_plan(licenses_df)
        for operator in ("Python", "Arrow", "NestedLoop")
    )
