"""Test winnowing-based line deduplication against a brute-force comparison of all line runs."""

from collections import Counter
from random import Random

import pytest

from backsight.llm import queries
from backsight.llm.line_dedup import remove_duplicate_line_runs
from tests.llm.corpus import (
    build_edge_case_rows,
    documents,
    preserves_colliding_columns,
    generate_text,
    write_documents,
)
from tests.support import collect_sorted_rows


def brute_force_line_dedup(rows, min_lines=3, min_bytes=200):
    """Remove repeated runs that meet either size threshold, dropping blank lines only inside minimal such runs."""

    def meets_threshold(run):
        return len(run) >= min_lines or sum(map(len, run)) >= min_bytes

    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines, deleted = (text or "").split("\n"), set()
        non_blank_lines = [
            (i, line.encode().strip())
            for i, line in enumerate(lines)
            if line.encode().strip()
        ]
        for start in range(len(non_blank_lines)):
            for stop in range(start + 1, len(non_blank_lines) + 1):
                line_numbers, run = zip(*non_blank_lines[start:stop])
                if run in seen and meets_threshold(run):
                    is_minimal = not (
                        meets_threshold(run[1:]) and meets_threshold(run[:-1])
                    )
                    deleted.update(
                        range(line_numbers[0], line_numbers[-1] + 1)
                        if is_minimal
                        else line_numbers
                    )
                seen.add(run)
        remaining_text = "\n".join(
            line for i, line in enumerate(lines) if i not in deleted
        )
        result.append((doc_id, None if text is None else remaining_text, len(deleted)))
    return result


@pytest.mark.parametrize("filled", [True, False])
def test_query_matches_brute_force(spark, tmp_path, filled):
    rows = build_edge_case_rows() if filled else []
    assert collect_sorted_rows(
        queries.deduplicated_lines(spark, write_documents(tmp_path, rows))
    ) == brute_force_line_dedup(rows)


@pytest.mark.parametrize(("min_lines", "min_bytes"), [(1, 200), (3, 12), (5, 1000)])
def test_overlapping_duplicate_runs_match_brute_force(spark, min_lines, min_bytes):
    rng = Random(min_lines)
    lines = ["a", " a\r", "b", "c", "", "  ", "déf", "long line", "a much longer line"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randint(0, 14))))
        for doc_id in range(150)
    ]
    result_df = remove_duplicate_line_runs(documents(spark, rows), min_lines, min_bytes)
    assert collect_sorted_rows(
        result_df, "doc_id", "text", "lines_deleted"
    ) == brute_force_line_dedup(rows, min_lines, min_bytes)


def test_handles_skew_long_texts_and_null_or_duplicate_ids(spark):
    passage = generate_text(Random(0), 55)
    long_text = "\n".join(map(str, range(40_000)))
    cases = [
        (0, f"own 0\n{passage}", f"own 0\n{passage}"),
        *(
            (doc_id, f"own {doc_id}\n{passage}", f"own {doc_id}")
            for doc_id in range(1, 500)
        ),
        (600, long_text, long_text),
        (601, f"top\n{long_text}\nbottom", "top\nbottom"),
        (602, "echo\n" * 50, "echo\n"),
        *[(603, "x\ny\nz", "x\ny\nz")] * 2,
        (None, "x\ny\nz\nrest", "rest"),
        (None, None, None),
    ]
    result = remove_duplicate_line_runs(
        documents(spark, [case[:2] for case in cases])
    ).toArrow()
    actual = zip(result["doc_id"].to_pylist(), result["text"].to_pylist())
    assert Counter(actual) == Counter(
        (doc_id, expected) for doc_id, _, expected in cases
    ) and preserves_colliding_columns(result)
