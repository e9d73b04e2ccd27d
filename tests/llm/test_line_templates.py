"""Tests that lines matching recurring templates are removed and all other lines are preserved."""

import re

import pytest

from keytrail.llm.line_templates import drop_template_lines
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    keeps_other_columns,
    get_executed_plan,
    random_words,
)

# Synthetic pages, each with one unique line surrounded by boilerplate.
NAMES = ("ada", "bo", "cy", "di", "ed", "flo")
NOTICE = random_words("notice", 90)


def make_unique_line(seed):
    return " ".join(["Posted", "by", *random_words(seed, 5)])


def page(index):
    notice = " ".join([*NOTICE[:40], NAMES[index], *NOTICE[41:]])
    byline = f"Posted by {NAMES[index]} on 2031-0{index + 1}-17 in Gardening"
    return "\n".join(
        [
            "  Accept cookies\r",
            byline,
            "",
            make_unique_line(index),
            f"{index} {index + 1}",
            notice,
        ]
    )


ROWS = [
    *((index, page(index)) for index in range(6)),
    *(
        (10 + index, f"Only four texts say this\n{make_unique_line(10 + index)}")
        for index in range(4)
    ),
    *((20 + index, "A text\nwith many copies") for index in range(9)),
    *((40 + index, text) for index, text in enumerate(EDGE_CASE_TEXTS)),
    (50, "\n".join(["Said often in one text"] * 9)),
    (51, "\n".join(["Accept cookies", " ".join(random_words(51, 30_000))] * 3)),
    (52, "Accept cookies"),
    (60, page(0)),
    (60, page(0)),
    (None, page(1)),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    return drop_template_lines(documents(spark, ROWS))


def test_masks_variable_fields_and_drops_template_lines(cleaned):
    rows_by_id = {row.doc_id: row for row in cleaned.collect()}
    for doc_id, index in [*zip(range(6), range(6), strict=True), (60, 0), (None, 1)]:
        row = rows_by_id[doc_id]
        assert (row.text, row.n_lines, row.n_dropped) == (
            f"\n{make_unique_line(index)}\n{index} {index + 1}",
            6,
            3,
        )
        assert row.templates[:2] == [
            "Accept cookies",
            "Posted by <*> on <*> in Gardening",
        ]
        assert row.templates[2].split() == [*NOTICE[:38], *["<*>"] * 6, *NOTICE[44:]]
    assert rows_by_id[51].text == "\n".join([" ".join(random_words(51, 30_000))] * 3)
    assert rows_by_id[52].text == ""


def test_preserves_rare_lines_duplicate_documents_and_edge_cases(cleaned):
    rows = cleaned.collect()
    assert len(rows) == len(ROWS) and keeps_other_columns(rows)
    unchanged = {
        row.doc_id: row.text
        for row in rows
        if row.n_dropped == 0 and row.templates == []
    }
    assert unchanged == {
        doc_id: text for doc_id, text in ROWS if doc_id in range(10, 51)
    }


def test_plan_has_no_python_udfs(cleaned):
    assert not re.search("Python|Pandas|Arrow", get_executed_plan(cleaned))


def test_keep_first_preserves_first_document_and_its_duplicates(spark):
    rows = drop_template_lines(documents(spark, ROWS), keep_first=True).collect()
    assert {row.doc_id for row in rows if row.n_dropped} == {
        1,
        2,
        3,
        4,
        5,
        51,
        52,
        None,
    }


def test_masks_variable_fields_when_every_value_recurs(spark):
    names = random_words("names", 8)
    rows = list(
        enumerate(
            f"Share this {a} story with {b} and all your friends"
            for a in names
            for b in names
        )
    )
    templates = {
        tuple(row.templates)
        for row in drop_template_lines(documents(spark, rows)).collect()
    }
    assert templates == {("Share this <*> story with <*> and all your friends",)}


def test_empty_input(spark):
    assert drop_template_lines(documents(spark, [])).collect() == []
