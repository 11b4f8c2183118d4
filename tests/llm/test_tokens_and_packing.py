"""Tokenizers against the public libraries; packing against its own rules."""

import os
import random
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

import corpus_pipeline
from skyfold.llm import packing, piece_transducer
from skyfold.llm.tokens import ChunkEncoder

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_strings_of_special_tokens_give_their_ids():
    texts = ["a <|endoftext|> hi", "a<|endoftext|>hi it's", "<|startoftext|><|endoftext|>\u0338 É", "<|ENDOFTEXT|> <|endoftext |>",
             "x\x1c<|endoftext|> y", "\t<|startoftext|>\n"]
    plain = Tokenizer.from_file(WORDS)
    with open(WORDS, encoding="utf-8") as f:
        got = [np.frombuffer(ids, "<u4").tolist() for ids in ChunkEncoder(f.read()).encode(texts)]
    assert got[0] == [320, 49407, 1883]
    assert got == [plain.encode(t, add_special_tokens=False).ids for t in texts]


def unigram_model(rule_name, spells, squeeze=True):
    """A small made-up model; its scores are exact in binary, so sums don't depend on their order."""
    model = sentencepiece_model_pb2.ModelProto()
    model.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name=rule_name).serialized_model_proto())
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, spells
    model.normalizer_spec.remove_extra_whitespaces = squeeze
    pieces = ["▁", *"abcdeinorst", "▁a", "▁the", "th", "▁th", "he", "in", "▁in", "ing", "on", "▁on", "er", "est", "▁test", "ab", "abc", "bca", "▁▁", "é"]
    parts = [("<unk>", 0, 2), ("<s>", 0, 3), ("</s>", 0, 3), *((f"<0x{b:02X}>", 0, 6) for b in range(256) if spells)]
    for text, score, kind in parts + [(p, -1 - (k * 7 % 32) / 8, 1) for k, p in enumerate(pieces)]:
        model.pieces.add(piece=text, score=score, type=kind)
    return model.SerializeToString()


def test_models_that_cut_text_otherwise_are_refused():
    model = sentencepiece_model_pb2.ModelProto.FromString(unigram_model("identity", True))
    model.pieces.add(piece="of▁the", score=-1, type=1)
    with pytest.raises(ValueError, match="over the end of a word"):
        piece_transducer.PieceTransducer(model.SerializeToString())


def check_packing(rows, capacity):
    """Sequences are gapless from offset 0 on and no longer than the capacity."""
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(places)


def test_rounds_place_every_document():
    rng = np.random.default_rng(4)
    for _ in range(20):
        lengths = {int(s): int(n) for s, n in zip(rng.integers(1, 101, 30), rng.integers(1, 50, 30))}
        ranks, ends = defaultdict(set), defaultdict(int)
        for length, rank, n, sequence, offset in packing.pack_runs(lengths, 100):
            ranks[length] |= set(range(rank, rank + n))
            for s in range(sequence, sequence + n):
                assert ends[s] == offset
                ends[s] += length
        assert {s: set(range(n)) for s, n in lengths.items()} == ranks
        assert max(ends.values()) <= 100
