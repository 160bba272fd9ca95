import pytest

from starmart.llm import token_totals as module
from starmart.llm.token_totals import commit_batch, merge_batches, token_totals

COLUMNS = "change string, source string, lang string, tokenizer string, n_tokens long, old_tokens long"


def test_inserts_deletes_and_revisions(spark, out_dir):
    first = [("insert", "a", "en", "v1", 5, None), ("insert", "a", "en", "v1", 5, None), ("insert", None, "de", "v1", None, None)]
    second = [("delete", "a", "en", "v1", 5, None), ("revise", "a", "en", "v1", 9, 5), ("insert", "a", "en", "v2", 7, None)]
    third = [("delete", "a", "en", "v2", 7, None), (None, "b", "en", "v2", 7, None)]
    for name, batch in [("1", first), ("2", second), ("1", first), ("3", third), ("2", second)]:
        commit_batch(spark.createDataFrame(batch, COLUMNS), out_dir, name)
    commit_batch(spark.createDataFrame([], COLUMNS), out_dir, "empty")
    got = {tuple(r) for r in token_totals(spark, out_dir).collect()}
    assert got == {("a", "en", "v1", 1, 9), (None, "de", "v1", 1, 0)}


def test_stops_and_merges_change_no_total(spark, out_dir, monkeypatch):
    assert token_totals(spark, f"{out_dir}/none").collect() == []

    def insert(tokens):
        return spark.createDataFrame([("insert", "a", "en", "v1", tokens, None)], COLUMNS)

    def total():
        return [tuple(r)[3:] for r in token_totals(spark, out_dir).collect()]

    commit_batch(insert(1), out_dir, "one")
    commit_batch(insert(10), out_dir, "two")
    with monkeypatch.context() as m:
        m.setattr(module, "publish", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        for step in (lambda: commit_batch(insert(100), out_dir, "three"), lambda: merge_batches(spark, out_dir)):
            with pytest.raises(RuntimeError):
                step()
            assert total() == [(2, 11)]
        commit_batch(insert(10), out_dir, "two")
    merge_batches(spark, out_dir)
    assert total() == [(2, 11)]
    for name, tokens in (("one", 1), ("three", 100), ("two", 10)):
        commit_batch(insert(tokens), out_dir, name)
    assert total() == [(3, 111)]
    merge_batches(spark, out_dir)
    commit_batch(insert(100), out_dir, "three")
    assert total() == [(3, 111)]
