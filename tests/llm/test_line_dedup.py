import random
from os.path import commonprefix

import pytest

from custodymart.llm.line_dedup import dedup_lines, find_maximal_repeats
from custodymart.llm.suffix_array import build_suffix_array
from tests.llm.support import (
    CLASHING_NAMES,
    assert_native_plan,
    documents,
    with_clashing_columns,
)
from tests.support.compare import assert_same_rows
from tests.support.spark import get_query_plan

LONG_LINE = "a line that is long enough to be a repeat by itself"


def dedup_by_brute_force(texts: list[str], min_chars: int) -> list[str]:
    seen, results = set(), []
    for text in texts:
        lines = text.split("\n")
        line_numbers = [line_no for line_no, line in enumerate(lines) if line.strip()]
        stripped_lines = [lines[line_no].strip() for line_no in line_numbers]
        duplicate_positions = set()
        for start in range(len(stripped_lines)):
            for end in range(start + 1, len(stripped_lines) + 1):
                run = tuple(stripped_lines[start:end])
                if run in seen and sum(map(len, run)) >= min_chars:
                    duplicate_positions.update(range(start, end))
                seen.add(run)
        removed = {line_numbers[pos] for pos in duplicate_positions}
        removed.update(
            *(
                range(line_numbers[pos], line_numbers[pos + 1])
                for pos in duplicate_positions
                if pos + 1 in duplicate_positions
            )
        )
        results.append(
            "\n".join(
                line for line_no, line in enumerate(lines) if line_no not in removed
            )
        )
    return results


def test_suffix_and_lcp_arrays_match_naive_sort(strained):
    rng = random.Random(1)
    sequences = [
        rng.choices(range(3), [8, 2, 1], k=rng.randint(1, 30)) for _ in range(25)
    ] + [[0] * 21] * 2
    rows = [
        (doc, pos, symbol)
        for doc, symbols in enumerate(sequences)
        for pos, symbol in enumerate(symbols)
    ]
    suffixes = sorted((sequences[doc][pos:], doc, pos) for doc, pos, _ in rows)
    expected = [
        (
            doc,
            pos,
            rank,
            len(commonprefix([suffix, suffixes[rank - 1][0]])) if rank else 0,
        )
        for rank, (suffix, doc, pos) in enumerate(suffixes)
    ]
    result = build_suffix_array(
        strained.createDataFrame(rows, "doc long, position int, symbol long")
    )
    assert_same_rows(result.select("doc", "position", "rank", "lcp"), expected)


@pytest.mark.parametrize("min_chars", [1, 9])
def test_matches_brute_force(strained, min_chars):
    rng = random.Random(min_chars)
    line_pool = ["a", "b", "c", "dd", " a\r", "", "  ", "eeee", "a longer line"]
    texts = [
        "\n".join(
            rng.choice(line_pool) if rng.random() < 0.93 else str(rng.random())
            for _ in range(rng.randint(1, 16))
        )
        for _ in range(60)
    ]
    result = dedup_lines(documents(strained, enumerate(texts)), min_chars)
    assert_native_plan(result)
    assert_same_rows(
        result.select("doc_id", "text"),
        enumerate(dedup_by_brute_force(texts, min_chars)),
    )


def test_short_lines_are_removed_only_within_a_long_duplicate_run(spark):
    docs = documents(
        spark,
        [
            (1, f"Title\n{LONG_LINE}\nEnd"),
            (2, f"own\nTitle\n\n{LONG_LINE}\nEnd\nmore"),
            (3, "Title\nx\nEnd"),
        ],
    )
    assert_same_rows(
        dedup_lines(docs),
        [
            (1, f"Title\n{LONG_LINE}\nEnd", 0, []),
            (2, "own\nmore", 4, [(1, 4, 1)]),
            (3, "Title\nx\nEnd", 0, []),
        ],
    )
    assert_same_rows(find_maximal_repeats(docs).filter("n_lines > 1"), [(2, 1, 3, 1)])


def test_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, LONG_LINE),
        (1, LONG_LINE),
        (1, LONG_LINE),
        (2, None),
        (3, ""),
        (4, f"{LONG_LINE}\nx"),
        (4, f"y\n{LONG_LINE}"),
        (None, None),
    ]
    result = dedup_lines(with_clashing_columns(documents(spark, rows)))
    assert result.columns == [
        "doc_id",
        "text",
        *CLASHING_NAMES,
        "removed_lines",
        "removed_runs",
    ]
    expected = [
        (None, ""),
        (1, LONG_LINE),
        (1, LONG_LINE),
        (2, None),
        (3, ""),
        (4, "x"),
        (4, "y"),
        (None, None),
    ]
    assert_same_rows(result.filter("row = 'mine'").select("doc_id", "text"), expected)


def test_deduplicates_long_document_of_identical_lines(spark):
    result = dedup_lines(documents(spark, [(1, "\n".join([LONG_LINE] * 2000))]))
    assert_same_rows(result, [(1, LONG_LINE, 1999, [(1, 1999, 1)])])
    assert (
        get_query_plan(result.filter("removed_lines > 0 AND text != ''")).count(
            "split("
        )
        == 1
    )


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).count() == 0
