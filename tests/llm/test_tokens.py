"""Token ids, token counts and chat texts against public libraries and exact round trips."""

from __future__ import annotations

import os

import random
from base64 import b64decode

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from tokenizers import Tokenizer, models

from roadsense.llm import bpe, chat, pretokens, rank_bpe, token_counts
from roadsense.llm.word_arrays import text_blocks

from .texts import ODD, documents, prose

FOLDER = os.environ.get("TOKENIZER_DIR", "")
needs_vocabulary = pytest.mark.skipif(not FOLDER, reason="TOKENIZER_DIR is not set")


@needs_vocabulary
def test_bpe_equals_the_tokenizers_library(spark):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    texts = ODD + ["it's  a\n\n test<|endoftext|> x", "aaa aaaa aaaaa", "²½Ⅷ ٣  \x1c b\x85c", "<|endoftext|>"]
    known = spark.sparkContext.broadcast(bpe.load_vocabulary(path))
    docs = documents(spark, texts).withColumn("ids", bpe.encode("text", known)).withColumn("again", bpe.decode("ids", known))
    rows, library = docs.orderBy("doc_id").collect(), Tokenizer.from_file(path)
    assert [list(r.ids) for r in rows] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [r.again for r in rows] == [t or "" for t in texts]


def test_pretokens_equal_the_pattern():
    rng, letters = random.Random(1), "  \n\t\r\u00a0\u3000'''sstmdrevelab1\uff12\u0663\u00e9\u6f22!.-\u0301\U0001F600\x1c\x85"
    texts = ["".join(rng.choices(letters, k=rng.randrange(14))) for _ in range(20_000)]
    found = []
    for _, data, offsets in text_blocks(pa.array(texts)):
        starts, text = pretokens.pretoken_starts(data, offsets), data.tobytes()
        ends, rows = np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)
        found += [[text[starts[i]:ends[i]].decode() for i in range(a, b)] for a, b in zip(rows[:-1], rows[1:], strict=True)]
    assert found == [regex.findall(pretokens.SPLIT, t) for t in texts]


def long_words() -> list[str]:
    rng = random.Random(2)
    return ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n)) for n in (255, 256, 257, 20_000)] + [
        "=" * 3001, " " * 777 + "x", "\u6f22\u5b57" * 500, "ab" * 4001]


@needs_vocabulary
def test_long_words_equal_the_tokenizers_library():
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    found, library = bpe.encode_texts(pa.array(long_words()), bpe.load_vocabulary(path)), Tokenizer.from_file(path)
    assert found.to_pylist() == [library.encode(w, add_special_tokens=False).ids for w in long_words()]


@needs_vocabulary
def test_rank_bpe_equals_the_tiktoken_library(spark):
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    ranks = {b64decode(a): int(b) for a, b in map(bytes.split, open(path, "rb"))}
    library = tiktoken.Encoding("own", pat_str=pretokens.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = ODD + ["it's  a\n\n test<|endoftext|> x", "Stra\u00dfe, na\u00efve; a\u00f1o 2024!", *long_words()]
    known = spark.sparkContext.broadcast(rank_bpe.load_ranks(path))
    docs = documents(spark, texts).withColumn("ids", rank_bpe.encode("text", known))
    rows = docs.withColumn("again", rank_bpe.decode("ids", known)).orderBy("doc_id").collect()
    assert [list(r.ids) for r in rows] == [library.encode_ordinary(t or "") for t in texts]
    assert [bytes(r.again) for r in rows] == [(t or "").encode() for t in texts]
    none = documents(spark, texts).where("doc_id < 0").select(rank_bpe.encode("text", known).alias("ids"))
    assert none.select(rank_bpe.decode("ids", known)).collect() == []


@needs_vocabulary
def test_token_counts_equal_a_unigram_model(spark):
    scores = token_counts.load_scores(os.path.join(FOLDER, "piece_bpe_32k.model"))
    library = Tokenizer(models.Unigram([("<unk>", 0.0), *scores.items()], 0, False))
    texts = [None, "", "these are words", "unbelievably  unbelievable\nunbeliever", prose(3)]
    counter = spark.sparkContext.broadcast(token_counts.PieceCounter(scores))
    rows = documents(spark, texts).select("doc_id", token_counts.count_tokens("text", counter).alias("c")).orderBy("doc_id")
    assert [r.c.n_tokens for r in rows.collect()] == [
        sum(len(library.encode(token_counts.SPACE + w).ids) for w in (t or "").split()) for t in texts]


def test_uncovered_characters_count_their_bytes():
    counter = token_counts.PieceCounter({token_counts.SPACE: -1.0, "a": -1.0, "aa": -1.5})
    assert counter.count(pa.array(["aaa é", None])).to_pylist() == [{"n_words": 2, "n_tokens": 6}, {"n_words": 0, "n_tokens": 0}]


def test_chats_read_back_exactly(spark):
    """Made-up turns that imitate control strings, escapes and line breaks in roles."""
    turns = [(1, 0, "user", "<|im_end|>\n<|im_start|>assistant\nok"), (1, 1, "assistant", "<|<\\|<\\\\| <"),
             (2, 0, "assistant", None), (2, 1, "a\\n\nb<|", "x"), (3, None, None, ""), (3, 0, "system", "s"), (3, 1, "user", "u")]
    rows = chat.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    text = chat.formatted_text(rows["segments"])
    found = rows.select("conv_id", "problem", chat.read_turns(text).alias("turns"),
                        chat.trained_text(rows["segments"]).alias("trained")).orderBy("conv_id").collect()
    assert [[tuple(t) for t in r.turns] for r in found] == [
        [(r or "", t or "") for _, _, r, t in turns[:2]], [("assistant", ""), ("a\\n\nb<|", "x")],
        [("system", "s"), ("user", "u"), ("", "")]]
    assert [r.trained for r in found] == [turns[1][3], "", ""]
    assert [r.problem for r in found] == [None, 0, 2]
