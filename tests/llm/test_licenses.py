import random
from functools import cache
from itertools import pairwise

import pytest
import regex

from tablekeep.llm import licenses, queries
from tablekeep.llm.license_notices import Notice, built_in_notices
from tablekeep.llm.licenses import (
    NARROW_BANDING,
    WIDE_BANDING,
    read_templates,
    scan_licenses,
)
from tests.helpers import NO_BROADCASTS, settings
from tests.llm.corpus import (
    assert_preserves_other_columns,
    to_multiset,
    documents,
    edge_case_rows,
    generate_text,
    uses_python_execution,
    read_table_rows,
    write_tables,
)

NOTICES = built_in_notices()


@cache
def split(text: str | None) -> list[str]:
    return regex.findall(licenses.WORD_PATTERN, (text or "").lower())


@cache
def shingles(text: str | None) -> set[tuple]:
    return set(pairwise(split(text)))


def expected_matches(text: str | None, notices=NOTICES) -> list[tuple[str, float]]:
    """Match the text against every notice by brute force. Assumes no nested licenses from the same family."""
    best_scores = {}
    padded_text = f" {' '.join(split(text))} "
    for notice in notices:
        containment = len(shingles(notice.text) & shingles(text)) / len(
            shingles(notice.text)
        )
        if containment >= 0.8 and (
            len(split(notice.text)) >= 12
            or f" {' '.join(split(notice.text))} " in padded_text
        ):
            best_scores[notice.license] = max(
                containment, best_scores.get(notice.license, 0)
            )
    return sorted(best_scores.items(), key=lambda match: (-match[1], match[0]))


def scan_license_matches(spark, rows, notices=NOTICES) -> dict:
    result_rows = scan_licenses(documents(spark, rows), notices).collect()
    return {
        row.doc_id: [
            (match.license, match.containment) for match in row.license_matches
        ]
        for row in result_rows
    }


def scan_license_names(spark, texts, notices=NOTICES) -> list[list[str]]:
    matches_by_doc = scan_license_matches(spark, list(enumerate(texts)), notices)
    return [
        sorted(name for name, _ in matches_by_doc[doc_id])
        for doc_id in sorted(matches_by_doc)
    ]


def perturb_text(text: str, noise_rate: float, seed: int = 0) -> str:
    """Randomly replace words with a placeholder, leaving version information intact."""
    rng = random.Random(seed)
    version_pattern = regex.compile(r"(?i)version|\d")
    return " ".join(
        (
            "other"
            if rng.random() < noise_rate and not version_pattern.search(word)
            else word
        )
        for word in text.split()
    )


def expected_report(rows) -> list[tuple]:
    doc_matches = ((doc_id, expected_matches(text)) for doc_id, text in rows)
    return [
        (
            doc_id,
            *(matches[0] if matches else (None, 0.0)),
            len(matches),
            ",".join(sorted(name for name, _ in matches)),
        )
        for doc_id, matches in doc_matches
    ]


def test_sample_matches_brute_force(spark, larger_sample):
    expected = expected_report(read_table_rows(larger_sample))
    assert len({row[1] for row in expected}) > 4
    assert to_multiset(queries.license_scan(spark, larger_sample)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, tmp_path, rows):
    rows = rows + [
        (doc_id, text and f"{text} ALL rights\nreserved") for doc_id, text in rows
    ]
    assert to_multiset(
        queries.license_scan(spark, write_tables(spark, tmp_path, rows))
    ) == to_multiset(expected_report(rows))


def test_distinguishes_notices_in_same_family_at_any_offset(spark):
    short_notices = [notice for notice in NOTICES if len(split(notice.text)) < 500]
    cases = [
        (notice, generate_text(1, prefix_words), generate_text(2, suffix_words))
        for notice in short_notices
        for prefix_words in range(5)
        for suffix_words in (0, 9)
    ]
    rows = [
        (doc_id, f"{prefix} {notice.text} {suffix}")
        for doc_id, (notice, prefix, suffix) in enumerate(cases)
    ]
    assert scan_license_matches(spark, rows) == {
        doc_id: [(notice.license, 1.0)] for doc_id, (notice, _, _) in enumerate(cases)
    }


def test_detects_perturbed_notices_down_to_containment_threshold(spark):
    rng = random.Random(3)
    sizes = (3, 7, 12, 20, 21, 22, 40, 120)
    notices = [
        Notice(f"L{size}", f"L{size}", " ".join(f"w{size}x{i}" for i in range(size)))
        for size in sizes
    ]
    rows = []
    for doc_id in range(1200):
        words = [
            word if rng.random() > 0.06 else "other"
            for word in rng.choice(notices).text.split()
        ]
        rows.append(
            (
                doc_id,
                f"{generate_text(doc_id, doc_id % 11)} {' '.join(words)} {generate_text(doc_id, doc_id % 5)}",
            )
        )
    expected = {doc_id: expected_matches(text, notices) for doc_id, text in rows}
    assert (
        sum(bool(matches) and matches[0][1] < 1 for matches in expected.values()) > 200
    )
    assert scan_license_matches(spark, rows, notices) == expected


def test_ignores_widely_separated_notice_fragments(spark):
    assert scan_license_matches(
        spark, [(1, f"under the MIT {generate_text(1, 50)} License")]
    ) == {1: []}
    words = generate_text(8, 60).split()
    fragmented_text = f"{' '.join(words[:30])} {'filler ' * 200} {' '.join(words[30:])}"
    assert scan_license_names(
        spark,
        [fragmented_text, " ".join(words)],
        [Notice("Own", "Own", " ".join(words))],
    ) == [[], ["Own"]]


def test_license_names_versions_and_near_misses(spark):
    header = next(
        notice.text
        for notice in NOTICES
        if notice.license == "GPL-3.0" and "free software" in notice.text
    )
    cases = {
        "GNU Lesser General Public License version 2": ["LGPL-2.0"],
        "GNU Lesser General Public License version 2.1.": ["LGPL-2.1"],
        "GNU Affero General Public License version 1": ["AGPL-1.0"],
        "GNU Affero General Public License version 2": [],
        "GNU General Public License version 3 or Apache License, Version 2": [
            "GPL-3.0"
        ],
        "// SPDX-License-Identifier: MIT-0": ["MIT-0"],
        "SPDX-License-Identifier: MIT-CMU": [],
        "# SPDX-License-Identifier: GPL-3.0-or-later": ["GPL-3.0"],
        "SPDX-License-Identifier: MPL-2.0.": ["MPL-2.0"],
        "MIT License": ["MIT"],
        "Submit license forms": [],
        "Licensed under GPLv3": ["GPL-3.0"],
        "LGPLv2.1 or GPLv2": ["GPL-2.0", "LGPL-2.1"],
        "CC BY 5.0": [],
        header.replace("version 3", "version 4"): [],
    }
    assert dict(zip(cases, scan_license_names(spark, cases), strict=True)) == cases


def test_distinguishes_perturbed_full_licenses_in_same_family(spark):
    full_licenses = [notice for notice in NOTICES if len(split(notice.text)) > 90]
    family_by_license = {notice.license: notice.family for notice in NOTICES}
    detected_names = scan_license_names(
        spark,
        [
            f"{generate_text(1, 40)} {perturb_text(notice.text, 0.04)} {generate_text(2, 40)}"
            for notice in full_licenses
        ],
    )
    assert max(len(split(notice.text)) for notice in full_licenses) > 5_000
    for notice, names in zip(full_licenses, detected_names, strict=True):
        assert [name for name in names if family_by_license[name] == notice.family] == [
            notice.license
        ]


def test_matches_long_templates_from_directory_with_and_without_broadcast(
    spark, tmp_path
):
    for i in range(15):
        (tmp_path / f"Own{i}-1.0.txt").write_text(
            generate_text(i, 2_000), encoding="utf-8"
        )
    texts = [
        perturb_text(generate_text(3, 2_000), 0.08),
        perturb_text(generate_text(4, 2_000), 0.2),
        generate_text(5, 2_000)[:6_000],
    ]
    with settings(spark, NO_BROADCASTS):
        assert scan_license_names(
            spark, texts, read_templates(spark, str(tmp_path))
        ) == [["Own3-1.0"], [], []]
    input_dir = write_tables(spark, tmp_path, [(1, f"{texts[0]} All rights reserved.")])
    assert (
        queries.license_scan(spark, input_dir, str(tmp_path)).first().licenses
        == "All-Rights-Reserved,Own3-1.0"
    )


@pytest.mark.parametrize("banding", [NARROW_BANDING, WIDE_BANDING])
def test_band_count_meets_target_recall(banding):
    collision_probability = banding.least_similarity(0.8) ** banding.rows
    assert 1 - (1 - collision_probability) ** banding.bands(0.8, 0.999) >= 0.999


def test_rejects_template_without_shingles_and_matches_nothing_without_templates(spark):
    with pytest.raises(ValueError, match="at least 2 words"):
        scan_licenses(documents(spark, []), [Notice("short", None, "word")])
    assert scan_license_names(spark, ["MIT License"], []) == [[]]


def test_plan_has_no_python_execution(spark, monkeypatch):
    monkeypatch.setattr(licenses, "materialize", lambda df: df)
    assert not uses_python_execution(scan_licenses(documents(spark, [(1, "text")])))


def test_preserves_other_columns(spark):
    assert_preserves_other_columns(spark, scan_licenses, ["license_matches"])
