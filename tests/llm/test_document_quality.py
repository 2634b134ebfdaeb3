import os
from collections import Counter
from pathlib import Path

import duckdb
import pytest

from tideline.llm import quality


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counts_match_reference_sql(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    con = duckdb.connect()
    con.execute(f"create view documents as select * from read_parquet('{base}/documents.parquet')")
    want = con.execute(Path(quality.__file__).with_name("document_quality.sql").read_text()).fetchall()
    found = quality.document_quality(spark, base).drop("kept").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect()
    assert Counter(map(tuple, found)) == Counter(map(tuple, want))


def letters(n):
    """A word for each number; lines that differ only in digits count as equal."""
    return "".join(chr(97 + int(d)) for d in str(n))


def test_menus_go_whatever_follows_them(spark):
    """200 made-up pages of one host: the same menu, then a text of its own with the same first words."""
    menu = "Home News Sport Contact"
    pages = [(i, f"{menu}\nRead the full {' '.join(f'story{letters(i)}x{letters(j)}' for j in range(60))}", "a") for i in range(200)]
    got = quality.judge(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()
    assert sum(menu in r["clean_text"] for r in got) == 1 and all(r["kept"] for r in got)


def test_near_copies_keep_what_they_share(spark):
    """100 made-up copies of one long text, each with another line changed."""
    lines = [" ".join(f"w{letters(i)}x{letters(j)}" for j in range(12)) for i in range(20)]
    pages = [(i, "\n".join([*lines[:i % 20], f"changed in copy {letters(i)}", *lines[i % 20 + 1:]]), "a")
             for i in range(100)]
    got = quality.judge(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()
    assert all(r["clean_text"] == dict((p[0], p[1]) for p in pages)[r["doc_id"]] for r in got)
