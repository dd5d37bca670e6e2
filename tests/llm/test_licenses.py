import random

import pytest

from custodymart.llm.license_templates import LicenseTemplate
from custodymart.llm.licenses import (
    block_stride,
    find_matching_blocks,
    scan_licenses,
    words_of,
)
from tests.llm.support import (
    assert_native_plan,
    documents,
    random_text,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_filtered_join_matches_brute_force(spark, threshold):
    rng = random.Random(3)

    def make_zipf_text(n_words: int) -> str:
        return " ".join(
            f"w{word}"
            for word in rng.choices(range(40), [1 / n for n in range(1, 41)], k=n_words)
        )

    templates = [
        LicenseTemplate(f"label {n}", "family", make_zipf_text(rng.randint(3, 14)))
        for n in range(12)
    ]
    texts = [make_zipf_text(rng.randint(0, 90)) for _ in range(80)]
    stride = block_stride(templates)
    expected = []
    for doc_id, words in enumerate(map(words_of, texts)):
        for start in range(0, max(len(words) - stride, 1), stride):
            for template_id, template in enumerate(templates):
                template_words = set(words_of(template.text))
                containment = len(
                    template_words.intersection(words[start : start + 2 * stride])
                ) / len(template_words)
                if containment >= threshold:
                    expected.append(
                        (doc_id, start, template_id, template.label, containment)
                    )
    assert expected
    assert_same_rows(
        find_matching_blocks(documents(spark, enumerate(texts)), templates, threshold),
        expected,
    )


def test_phrases_are_matched_on_word_tokens(spark):
    text = "CC-BY-NC; or under\nthe MIT license. Not under the MİT license, nor éCC BY NC. cc by nc"
    result = scan_licenses(documents(spark, [(1, text)]))
    assert_native_plan(result)
    assert_same_rows(result, [(1, 20, 3, 0, 17, "cc-by-nc,mit", "cc-by-nc,mit", 1.0)])


def test_templates_match_edited_notices_and_distinguish_variants(spark):
    notices = {
        "bsd": "Redistribution & use in source and binary form, with or\n * without modification, are permitted "
        "provided that the following conditions are met",
        "gpl-3": "the GNU General Public License as published by the Free Software Foundation, either version 3",
        "lgpl-3": "GNU Lesser General Public License, version 3",
        "cc-by-sa": "Licensed under CC BY-SA 4.0.",
        "": "You need a license to fish in public waters.",
    }
    rng = random.Random(0)
    texts = [
        f"{random_text(rng, 55)} {notice} {random_text(rng, 100)}"
        for notice in notices.values()
    ]
    result = (
        scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [row.labels for row in result] == list(notices)
    assert [row.score for row in result] == pytest.approx([18 / 19, 1, 1, 1, 0])
    assert not any(row.base_labels for row in result)


def test_edge_case_rows_and_column_name_collisions(spark):
    long_text = "the " * 300_000 + "Apache License, Version 2.0"
    rows = [
        (1, None),
        (2, ""),
        (None, "cc by nc"),
        (3, long_text),
        (3, "none"),
        *[(4, "All rights reserved")] * 2,
    ]
    assert_same_rows(
        scan_licenses(with_clashing_columns(documents(spark, rows))),
        [
            (1, 0, 0, None, None, "", "", 0.0),
            (2, 0, 0, None, None, "", "", 0.0),
            (None, 3, 1, 0, 0, "cc-by-nc", "cc-by-nc", 1.0),
            (3, 300_005, 1, 300_000, 300_000, "apache-2", "apache-2", 1.0),
            (3, 1, 0, None, None, "", "", 0.0),
            *[(4, 3, 0, None, None, "", "all-rights-reserved", 1.0)] * 2,
        ],
    )


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).count() == 0
