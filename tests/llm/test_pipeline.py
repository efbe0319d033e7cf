import corpus_pipeline
from starmart.llm import bpe
from starmart.llm.batches import ROWS_AT_ONCE
from starmart.sources.tables import read_table


def test_pipeline_keeps_columns_and_reports_whole_tokens(spark, data_root):
    for tables in (f"{data_root}/odd", f"{data_root}/sf0.001"):
        docs = read_table(spark, tables, "documents")
        for _, stage in corpus_pipeline.STAGES[:-1]:
            before, docs = docs, stage(spark, docs, tables)
            assert docs.columns == before.columns
        done = corpus_pipeline.run(spark, tables)
        assert 0 < done.count() < read_table(spark, tables, "documents").count()
        assert done.where("NOT round_trip").count() == 0


def test_leaks_go_whatever_their_id(spark, data_root):
    tables = f"{data_root}/sf0.001"
    item = read_table(spark, tables, "benchmark").where("length(text) > 40").first()["text"]
    docs = spark.createDataFrame([(None, item), (None, "nothing of the kind"), (1, item), (2, None)], "doc_id bigint, text string")
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, tables).collect()
    assert sorted(map(str, map(tuple, kept))) == ["(2, None)", "(None, 'nothing of the kind')"]


def test_cuts_leave_other_characters_alone(spark, data_root):
    passage = "".join(chr(0x4E00 + 7 * k) for k in range(40))
    # Made up for the test: U+FFFD as in badly decoded pages, and characters that share their last bytes or first ones.
    docs = spark.createDataFrame([(1, f"\u4e01{passage}\u4e02"), (2, f"a\ufffdb \u4f01{passage}\u4e03 c\ufffd")], "doc_id bigint, text string")
    kept = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, docs, data_root).collect()}
    assert kept[2] == "a\ufffdb  c\ufffd"


def test_token_encoding_takes_few_texts_at_a_time(spark, data_root, monkeypatch):
    encode = bpe.encode

    def watched(docs, ranks, keep):
        def few(batches):
            for batch in batches:
                if len(batch) > ROWS_AT_ONCE:
                    raise ValueError(f"{len(batch)} texts at once")
                yield batch

        return encode(docs.mapInArrow(few, docs.schema), ranks, keep)

    monkeypatch.setattr(bpe, "encode", watched)
    docs = spark.range(0, 3 * ROWS_AT_ONCE, 1, 1).selectExpr("id AS doc_id", "'some text' AS text")
    assert corpus_pipeline.encode_tokens(spark, docs, data_root).where("round_trip").count() == 3 * ROWS_AT_ONCE
