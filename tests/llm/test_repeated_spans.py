import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from agelens.llm import jobs
from agelens.llm.repeated_spans import remove_repeated_spans
from agelens.llm.shared_segments import segment_text
from agelens.llm.suffix_array import build_suffix_array
from tests.comparison import assert_same_rows, run_reference_query
from tests.llm.corpora import (
    assert_rows_pass_through,
    make_documents,
    edge_case_documents,
    random_text,
    apply_random_edits,
)


def assert_equal_to_brute_force(rows, width: int):
    texts = [(row.text or "").encode() for row in rows]
    first_ids = {}
    for doc_id, text in sorted(
        (row.doc_id, text) for row, text in zip(rows, texts) if row.doc_id is not None
    ):
        for start in range(len(text) - width + 1):
            first_ids.setdefault(text[start : start + width], doc_id)

    for row, text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - width + 1):
            if (
                row.doc_id is not None
                and first_ids[text[start : start + width]] < row.doc_id
            ):
                removal_mask[start : start + width] = b"\1" * width
        assert list(map(tuple, row.removed)) == [
            run.span() for run in re.finditer(b"\1+", removal_mask)
        ]
        assert row.kept == bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )


@settings(deadline=None, max_examples=300)
@given(
    st.binary(max_size=60)
    | st.lists(st.sampled_from([b"\0", b"ab", b"a", b"\xff"]), max_size=150).map(
        b"".join
    )
)
def test_suffix_array_sorts_all_suffixes(text):
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(
        range(len(text)), key=lambda n: text[n:]
    )


@pytest.mark.parametrize(
    "text",
    [random_text(random.Random(0), 1_500) * 2, "a" * 900 + "b", "ba" * 900],
    ids=len,
)
def test_suffix_array_handles_long_and_periodic_texts(text):
    text = text.encode()
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == sorted(
        range(len(text)), key=lambda n: text[n:]
    )


@pytest.mark.parametrize("width", [8, 21, 50, 77])
def test_segments_cover_each_window_once_with_consistent_anchors(width):
    text = (random_text(random.Random(1), 2_100) * 3 + " " * 200).encode()
    segments = segment_text(text, width).T
    anchors = [
        (start, anchor)
        for first, stop, anchor in segments
        for start in range(first, stop - width + 1)
    ]
    assert [start for start, _ in anchors] == list(range(len(text) - width + 1))
    windows = {(text[start : start + width], anchor) for start, anchor in anchors}
    assert len(windows) == len(dict(windows))


def test_removes_expected_spans_from_small_corpus(spark):
    texts = {
        5: "<abcdefgh|01234567>",
        7: "abcdefgh01234567",
        9: "..cdefgh01..abcdefg",
        2: "zzzzzzzzzzzz",
        3: "z" * 7,
    }
    actual = {
        row.doc_id: row[-2:]
        for row in remove_repeated_spans(
            make_documents(spark, texts.items()), 8
        ).collect()
    }
    assert actual.pop(7) == ([(0, 16)], b"") and actual.pop(9) == (
        [(2, 10)],
        b"....abcdefg",
    )
    assert actual == {doc_id: ([], texts[doc_id].encode()) for doc_id in (5, 2, 3)}


@pytest.mark.parametrize("width, per_sort", [(50, 2**15), (50, 24), (13, 2**15)])
def test_span_removal_matches_brute_force(spark, as_if_large, width, per_sort):
    rng = random.Random(2)
    passage = random_text(rng, 12)
    original = random_text(rng, 150)
    texts = [
        f"{random_text(rng, 10)} {passage[rng.randint(0, 25) :]} {random_text(rng, 10)}"
        for _ in range(150)
    ]
    texts += [apply_random_edits(rng, original, rng.randint(0, 12)) for _ in range(30)]
    texts += ["".join(rng.choices(["é" * 9, "ab", "è"], k=40)) for _ in range(30)]
    texts += [original] * 100 + texts[:10]
    docs = make_documents(spark, zip(rng.sample(range(-500, 500), len(texts)), texts))
    assert_equal_to_brute_force(
        remove_repeated_spans(docs, width, per_sort).collect(), width
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    assert_equal_to_brute_force(
        assert_rows_pass_through(remove_repeated_spans(edge_case_documents(spark))), 50
    )
    assert remove_repeated_spans(make_documents(spark, [])).collect() == []


def test_job_matches_reference_query(spark, small_dir):
    assert_same_rows(
        jobs.substring_dedup(spark, small_dir),
        run_reference_query(small_dir, "substring_dedup"),
    )
