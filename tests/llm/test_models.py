"""Tokens, chat examples, toxicity and the whole pipeline on invented rows."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from stratum.llm import chat, tokens, toxicity
from stratum.llm.queries import piece_model


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=piece_model())


def test_ids_and_texts_equal_the_library(spark, library):
    rng = random.Random(2)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    alphabet = "ab  eetthhiinn\n\t▁éß漢😀.,aaaa==--//0011"
    texts = [None, "", " ", "<s> </s> <0x41>", "the " * 3000, "a" * 5000]
    texts += ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 40))) for _ in range(300)]
    texts += ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 6))) for _ in range(700)]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, token_ids string")
    coded = tokens.decode_documents(tokens.encode_documents(frame, piece_model()), piece_model()).collect()
    assert len(coded) == len(texts)
    for row in coded:
        expected = library.encode(texts[row["doc_id"]] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == expected
        assert row["decoded_text"] == library.decode(expected)


def test_escaping_can_be_undone(spark):
    rng = random.Random(4)
    parts = ["<", "[", "\\", "|", "/", "s>", "INST]", "/INST]", "SYS>>", "<|end|>", "</s>", "<<SYS>>", "$1", "x", "\n"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 9))) for _ in range(2000)]
    frame = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("safe", chat.escape(F.col("text")))
    for row in frame.withColumn("back", chat.unescape(F.col("safe"))).collect():
        assert row["back"] == row["text"]
        assert not any(x in row["safe"] for x in ("<|", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_examples_hold_all_turns_and_train_on_replies_only(spark):
    """Invented chat turns, some of which quote control strings."""
    said = {
        1: [("system", "be <|end|> kind"), ("user", "hi"), ("assistant", "[INST] hello"), ("user", ""), ("assistant", "b\n")],
        2: [("user", "only a question"), (None, None)],
        3: [("assistant", "é😀"), ("user", "late")],
    }
    rows = [(c, t, r, x) for c, turns in said.items() for t, (r, x) in enumerate(turns)]
    rng = random.Random(1)
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    examples = chat.training_examples(frame)
    assert {r["conv_id"]: r["count"] for r in examples.groupBy("conv_id").count().collect()} == {1: 2, 2: 1, 3: 2}
    first = examples.where("conv_id = 1 AND example = 0").collect()[0]["formatted"]
    assert first.count(chat.START) == 3
    for row in chat.summary(examples).collect():
        turns = [(r or "", x or "") for r, x in said[row["conv_id"]]]
        learned = "".join(x for r, x in turns if r == "assistant")
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in turns).encode()).hexdigest()
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert chat.summary(chat.training_examples(frame.limit(0))).count() == 0


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    model = toxicity.fit(docs, labels.where(~held_out))
    scored = toxicity.score(docs.join(labels, "doc_id").where(held_out), model).join(labels, "doc_id").collect()
    right = np.mean([(r["score"] >= 0.5) == (r["toxic"] == 1) for r in scored])
    assert len(scored) > 100 and right >= 0.9


def test_toxicity_of_odd_rows(spark):
    """Invented labels: texts with one made-up insult are toxic."""
    rng = random.Random(0)
    prose = lambda: " ".join("".join(rng.choice("aeinrst") for _ in range(rng.randint(2, 7))) for _ in range(30))
    rows = [(i, f"{prose()} blorkhead {prose()}" if i % 2 else prose()) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.fit(docs, docs.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("toxic")))
    odd = [(1, None), (2, ""), (3, "b l o r k h e a d"), (4, "blork-head"), (5, "blorkxhead"), (6, prose()), (6, "Blorkhead!")]
    got = toxicity.score(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert [r["score"] >= 0.5 for r in got] == [False, False, True, True, True, False, True]
    untrained = toxicity.fit(docs, docs.select("doc_id", F.lit(0).alias("toxic")))
    assert all(r["score"] < 0.5 for r in toxicity.score(docs, untrained).collect())


def test_an_inserted_letter_does_not_hide_an_insult(spark, data_root):
    """The insults are those of the labelled texts, each with every letter put in at every place."""
    folder = str(data_root / "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    clashing = docs.withColumns({"toxic": F.lit("no"), "l_id": F.lit(1)})
    model = toxicity.fit(clashing, labels)
    for word in ("idiot", "scum", "loser", "moron", "trash", "clown"):
        changed = [word[:i] + x + word[i:] for i in range(1, len(word)) for x in "abcdefghijklmnopqrstuvwxyz"]
        assert model.probability(model.margins([word]))[0] >= 0.5
        assert np.mean(model.probability(model.margins(changed)) >= 0.5) >= 0.8
    assert toxicity.score(clashing.limit(0), model).count() == 0


def test_pipeline_keeps_the_columns_and_only_good_documents(spark, data_root):
    folder = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    own = docs.withColumns({"mix_note": F.lit("n"), "mix_pass": F.col("doc_id") + 1, "digest": F.lit("d"), "kept": F.lit(0), "row": F.lit(7)})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, own, folder)
        assert kept.columns == own.columns, name
        assert kept.where("mix_note != 'n' OR mix_pass != doc_id + 1 OR digest != 'd' OR kept != 0 OR row != 7").count() == 0, name
        assert stage(spark, docs.limit(0), folder).count() == 0, name
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "token_ids"]
    assert 0 < result.select("doc_id").distinct().count() < docs.count()
    assert os.environ["TOKENIZER_DIR"] in piece_model()
