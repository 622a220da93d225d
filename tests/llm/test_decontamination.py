import random
import re

import pytest
from pyspark.sql.functions import array_join, lit

from marketsignals.llm import decontamination
from marketsignals.llm.decontamination import drop_contaminated, find_contamination
from marketsignals.llm.templates import template_form, extract_tokens
from marketsignals.operators import skew
from tests.llm.corpora import (
    collect_by_id,
    make_documents_df,
    edge_case_rows,
    random_text,
)
from tests.support import make_df, plan_text, values

# Synthetic benchmark questions.
QUESTION_TEMPLATE = "{} rides {} to the market with {} and then {} waits while {} buys {} apples. How many does {} carry home?"
QUESTION = QUESTION_TEMPLATE.format("Mara", "12 km", "Tom", "Mara", "Tom", "5", "she")
SHORT_QUESTION = "Which river runs through the old town?"


@pytest.fixture(scope="module")
def benchmark_items(spark):
    rows = [
        (1, QUESTION),
        (7, QUESTION),
        (2, SHORT_QUESTION),
        (3, None),
        (4, ""),
        (5, "Yes."),
        (6, "1 2 3 4 5 6 7 8 9"),
    ]
    return make_df(spark, "item_id long, text string", rows).withColumn(
        "tokens", lit(0)
    )


def test_template_form_uses_typed_placeholders(spark):
    text = lit("Ana paid $1,200.50 for three Hours of her time, 5% OFF")
    template = (
        spark.range(1)
        .select(template_form(array_join(extract_tokens(text), " ")))
        .first()[0]
    )
    assert " ".join(template) == "@ paid ~ # for # ~ of ^ time # ~ off"


@pytest.mark.parametrize("is_large", [False, True])
def test_flags_only_copies_and_consistent_reparameterisations(
    spark, benchmark_items, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(decontamination, "FILTER_WORDS", 16)
    filler = random_text(random.Random(1), 50)
    cases = [
        (f"{filler} {QUESTION} {filler}", [(1, False)]),
        (QUESTION.upper().replace(" ", " \n"), [(1, False)]),
        (
            QUESTION_TEMPLATE.format(
                "Olek", "3.5 miles", "Zoë", "Olek", "Zoë", "nine", "he"
            ),
            [(1, True)],
        ),
        (QUESTION_TEMPLATE.format("Olek", "3 km", "Zoë", "Ivo", "Zoë", "9", "he"), []),
        (
            QUESTION_TEMPLATE.format("Olek", "3 km", "Olek", "Olek", "Olek", "9", "he"),
            [],
        ),
        (" ".join(QUESTION.split()[:13]), [(1, False)]),
        (" ".join(QUESTION.split()[:12]), []),
        (
            f"{edge_case_rows()[5][1]} {SHORT_QUESTION} {QUESTION} {QUESTION}",
            [(1, False), (2, False)],
        ),
        ("Yes. 9 8 7 6 5 4 3 2 1", []),
    ]
    rows = [
        *((doc_id, text) for doc_id, (text, _) in enumerate(cases)),
        *edge_case_rows(),
    ]
    result_df = find_contamination(make_documents_df(spark, rows), benchmark_items)
    actual = {
        doc_id: [(m.item_id, m.reparameterised) for m in matches]
        for doc_id, matches in collect_by_id(result_df, "matches").items()
    }
    assert [actual[doc_id] for doc_id in range(len(cases))] == [
        expected for _, expected in cases
    ]
    assert values(result_df, "contaminated") == [False] * (len(rows) - 5) + [True] * 5


def test_drops_contaminated_rows_by_text_regardless_of_id(spark, benchmark_items):
    docs_df = make_documents_df(
        spark,
        [
            (1, SHORT_QUESTION),
            (1, "clean"),
            (None, SHORT_QUESTION),
            (None, None),
            *[(2, "twice")] * 2,
        ],
    )
    clean_df = drop_contaminated(docs_df, benchmark_items)
    assert clean_df.dtypes == docs_df.dtypes
    assert values(clean_df, "doc_id", "text") == [
        (None, None),
        (1, "clean"),
        (2, "twice"),
        (2, "twice"),
    ]
    assert drop_contaminated(docs_df, benchmark_items.limit(0)).count() == 6


def test_plan_avoids_python_udfs_and_tokenises_each_text_once(
    spark, benchmark_items, tmp_path, monkeypatch
):
    make_documents_df(spark, [(1, SHORT_QUESTION)]).write.parquet(
        str(tmp_path / "docs")
    )
    plans = {}
    original_materialize = decontamination.materialize

    def capture_plan(df, label):
        plans[label] = plan_text(df)
        return original_materialize(df, label)

    monkeypatch.setattr(decontamination, "materialize", capture_plan)
    result_df = find_contamination(
        spark.read.parquet(str(tmp_path / "docs")), benchmark_items
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop",
        " ".join([*plans.values(), plan_text(result_df)]),
    )
    assert plans["likely-windows"].count("regexp_extract_all") == 1
