"""The whole way from documents to packed sequences, over the small tables."""

from __future__ import annotations

import glob
import os
import re

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from starloom.session import work_root


def test_every_stage_works_on_what_the_one_before_it_kept(spark, sf_small):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    earlier = set(glob.glob(f"{work_root(spark).removeprefix('file:')}/starloom/corpus_pipeline/*"))
    packed = corpus_pipeline.run(spark, sf_small).toPandas()
    (folder,) = set(glob.glob(f"{work_root(spark).removeprefix('file:')}/starloom/corpus_pipeline/*")) - earlier

    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    left = {row["doc_id"]: row["text"] for row in docs.collect()}
    toxic = {row["doc_id"] for row in spark.read.parquet(f"{sf_small}/labels.parquet").where("toxic = 1").collect()}
    kept = {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        stage = spark.read.parquet(f"{folder}/{name}")
        assert stage.columns == docs.columns
        kept[name] = {row["doc_id"]: row["text"] for row in stage.collect()}
        assert kept[name].items() <= left.items() and len(kept[name]) == stage.count()
        assert len(kept[name]) > len(left) / 2
        left = kept[name]
    assert len(toxic & kept["toxicity"].keys()) < len(toxic) / 2
    copies = kept["near_duplicates"].values()
    assert len(set(copies)) == len(copies) and set(copies) <= set(kept["quality"].values())

    def words(text: str | None) -> str:
        return " " + " ".join(re.findall(r"\w+", (text or "").lower())) + " "

    items = [words(row["text"]) for row in spark.read.parquet(f"{sf_small}/benchmark.parquet").collect()]
    texts = [words(text) for text in left.values()]
    assert not [item for item in items if item.strip() and any(item in text for text in texts)]

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    lengths = {key: len(tokenizer.encode(text or "", add_special_tokens=False).ids) + 1 for key, text in left.items()}
    assert packed.groupby("doc_id")["length"].sum().to_dict() == lengths
    assert packed.groupby("sequence_id")["length"].sum().max() <= 1024
