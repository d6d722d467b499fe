"""All stages of the corpus pipeline in a row on the small tables, and going on after a stop."""

import os

from tokenizers import Tokenizer

import corpus_pipeline
from callmart.session import work_folder


def test_stages_follow_each_other_and_a_stopped_run_goes_on(spark, small_root, monkeypatch):
    folder, stages = work_folder(spark, "test_pipeline"), corpus_pipeline.STAGES

    def fails(spark, docs, root):
        raise RuntimeError("stopped")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [*stages[:4], ("token file", fails)])
    try:
        corpus_pipeline.run(spark, small_root, folder)
    except RuntimeError:
        pass
    done = [("done before", fails)] * 4
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*done, stages[4]])
    tokens = {r.doc_id: r for r in corpus_pipeline.run(spark, small_root, folder).collect()}

    source = spark.read.parquet(f"{small_root}/documents.parquet")
    kept = [spark.read.parquet(f"{folder}/{k}") for k in range(4)]
    ids = [{r[0] for r in docs.select("doc_id").collect()} for docs in (source, *kept)]
    assert all(docs.columns == source.columns for docs in kept)
    assert all(after <= before for before, after in zip(ids, ids[1:])) and ids[3] == ids[4] == tokens.keys()
    toxic = {r[0] for r in spark.read.parquet(f"{small_root}/labels.parquet").filter("toxic = 1").select("doc_id").collect()}
    assert len(toxic & ids[1]) < len(toxic & ids[0]) / 2  # learned from a handful of labels

    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    at = 0
    for row in kept[3].select("doc_id", "text").toPandas().itertuples():  # the order of the mix is the order of the file
        length = len(tokenizer.encode(row.text or "", add_special_tokens=False).ids) + 1
        assert (tokens[row.doc_id].start, tokens[row.doc_id].n_tokens) == (at, length)
        at += length
