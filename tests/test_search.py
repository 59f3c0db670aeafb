"""Which pieces of a search term are looked up in the index."""

from pyspark.sql import functions as F

from readerly.functions import search
from readerly.functions.search import probe_grams, top_matches


def test_pieces_of_a_term(spark):
    terms = {"Abcde": ["abc", "bcd", "cde"], "a_bc%": ["a", "bc"], r"x\_y\%": ["x_y", "_y%"], "%_": [], "": []}
    found = spark.createDataFrame([(t,) for t in terms], "term string").select("term", probe_grams(F.col("term")).alias("grams"))
    assert {r.term: r.grams for r in found.collect()} == terms


def test_terms_with_common_and_rare_pieces(spark):
    docs = spark.createDataFrame([(i, "a common name") for i in range(50)] + [(50, "a xylophone b"), (51, None)], "id long, name string")
    terms = spark.createDataFrame([("a_xyl",), ("common%name",), ("common%absent",), ("%",)], "term string")
    found = {(r.term, r.rank, r.id) for r in top_matches(terms, docs, "id", ["name"], 2).collect()}
    assert found == {("a_xyl", 1, 50), *[(t, i + 1, i) for t in ("common%name", "%") for i in (0, 1)]}


def test_common_terms_stop_early_and_late_matches_are_found(spark, monkeypatch):
    """Of 3000 names with the same pieces, a term takes few rows if the first ones match, and all if only the last do."""
    taken = []

    def counted(frame):
        saved = cut_lineage(frame)
        if saved.columns == ["term", "id"]:
            taken.append(saved.count())
        return saved

    cut_lineage = search.cut_lineage
    monkeypatch.setattr(search, "cut_lineage", counted)
    docs = spark.createDataFrame([(i, "abcabd" if i < 2990 else "abdabc") for i in range(3000)], "id long, name string")
    terms = spark.createDataFrame([("abc",), ("ABC",), ("abd%abc",), ("bda",)], "term string")
    found = {(r.term, r.rank, r.id) for r in top_matches(terms, docs, "id", ["name"], 2).collect()}
    assert found == {(t, i + 1, i + first) for t, first in (("abc", 0), ("ABC", 0), ("abd%abc", 2990), ("bda", 2990)) for i in (0, 1)}
    assert sum(taken) < 200


def test_a_term_meets_only_rows_that_contain_all_of_it(spark, monkeypatch):
    """All pieces of three characters of the terms are common, the terms themselves are not."""
    places = []

    def counted(frame):
        saved = cut_lineage(frame)
        if "place" in saved.columns:
            places.append(saved.count())
        return saved

    cut_lineage = search.cut_lineage
    monkeypatch.setattr(search, "cut_lineage", counted)
    rows = [(i, ("abcd bcde", "cdef")[i % 2]) for i in range(400)] + [(400, "xabcdefx"), (401, "a long name: abcdef, abcdefg")]
    docs = spark.createDataFrame(rows, "id long, name string")
    terms = spark.createDataFrame([("abcdef",), ("Long name: abcdef, a",), ("long name: abcdef, b",)], "term string")
    found = {(r.term, r.rank, r.id) for r in top_matches(terms, docs, "id", ["name"], 2).collect()}
    assert found == {("abcdef", 1, 400), ("abcdef", 2, 401), ("Long name: abcdef, a", 1, 401)}
    assert sum(places) < 20
