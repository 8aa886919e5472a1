"""SentencePiece encoding and decoding on the tokenizers library.

The model file is parsed and rebuilt: its normaliser, the marker that stands
for a space, its scores (of a unigram model, or as the order in which a BPE
model merges) and the byte tokens for characters it lacks.  The library then
encodes batches on several threads.  Words are encoded once each where no token
can cross the space between them.

A rebuilt model is compared with SentencePiece itself on texts of the corpus
before it is used, and refused if any id differs.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer, decoders, models, normalizers

from territoria.llm.tables import gather_runs, read_table, text_slices
from territoria.llm.tokens import PieceEncoder, encode_mixed, flat_ids

SPACE = "▁"
UNIGRAM, BPE = 1, 2
UNKNOWN, BYTE = 2, 6
# Texts on which a rebuilt model must agree with SentencePiece.
COMPARED = 200


def _merges(scores: dict[str, float]) -> list[tuple[str, str]]:
    """Pairs that merge into a known piece, the best-scored piece first."""
    found = [(-score, piece[:k], piece[k:]) for piece, score in scores.items() for k in range(1, len(piece))
             if piece[:k] in scores and piece[k:] in scores]
    return [(left, right) for _, left, right in sorted(found, key=lambda m: m[0])]


class PieceModel:
    """The model file at `path`, which every executor must be able to read."""

    def __init__(self, path: str):
        proto = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            proto.ParseFromString(f.read())
        pieces, rules, self.trainer = proto.pieces, proto.normalizer_spec, proto.trainer_spec
        unknown = next((p.piece for p in pieces if p.type == UNKNOWN), None)
        if self.trainer.model_type == UNIGRAM:
            model = models.Unigram([(p.piece, p.score) for p in pieces], self.trainer.unk_id, self.trainer.byte_fallback)
        elif self.trainer.model_type == BPE:
            model = models.BPE({p.piece: k for k, p in enumerate(pieces)},
                               _merges({p.piece: p.score for p in pieces if p.type == 1}), unk_token=unknown,
                               fuse_unk=True, byte_fallback=self.trainer.byte_fallback)
        else:
            raise ValueError("only unigram and BPE models can be rebuilt")
        steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
        if rules.remove_extra_whitespaces:
            steps += [normalizers.Strip(), normalizers.Replace(" {2,}", " ")]
        by_word = not steps and rules.add_dummy_prefix and self.trainer.byte_fallback
        if rules.add_dummy_prefix:
            steps.append(normalizers.Prepend(SPACE))
        self.whole = Tokenizer(model)
        self.whole.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
        self.whole.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(),
                                                *[decoders.Strip(" ", 1, 0)] * rules.add_dummy_prefix])
        self.by_word = by_word and not any(SPACE in p.piece.lstrip(SPACE) for p in pieces)
        self.bytes = [bytes([int(p.piece[1:-1], 16)]) if p.type == BYTE else p.piece.encode() for p in pieces]
        self.words = PieceEncoder(Tokenizer(model), np.array([len(b) for b in self.bytes]))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of `texts` (no nulls) in a row, and where each text's ids end."""
        if not self.by_word:
            return self._encode_whole(texts)
        apart = np.asarray(pc.match_substring_regex(texts, f"^$|^ |  |{SPACE}"), bool)
        return encode_mixed(texts, apart, self._encode_whole, self._encode_words)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return flat_ids(self.whole.encode_batch_fast(texts.to_pylist(), add_special_tokens=False))

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        split = pc.split_pattern(texts, " ")
        cuts = np.asarray(split.offsets, np.int64)
        coded = split.flatten().dictionary_encode()
        marked = pc.binary_join_element_wise(pa.scalar(SPACE, pa.large_string()), coded.dictionary,
                                             pa.scalar("", pa.large_string()))
        flat, lengths = self.words.encode(marked)
        codes = coded.indices.to_numpy()
        return (gather_runs(flat, np.cumsum(lengths) - lengths, lengths, codes),
                np.cumsum(lengths[codes])[cuts[1:] - cuts[0] - 1])

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.whole.decode_batch(ids, skip_special_tokens=False)


@functools.lru_cache(1)
def piece_model(path: str) -> PieceModel:
    """The model of a worker process; its next tasks use it again."""
    return PieceModel(path)


def differing_texts(path: str, texts: list[str]) -> list[str]:
    """Those of `texts` whose ids differ from SentencePiece's own."""
    own = sentencepiece.SentencePieceProcessor(model_file=path)
    ids, ends = PieceModel(path).encode(pa.array(texts, pa.large_string()))
    return [t for t, run in zip(texts, np.split(ids, ends[:-1])) if own.encode(t) != run.tolist()]


def encode_pieces(docs: DataFrame, path: str) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, `ids` (little-endian uint32) and
    `decoded`, the text those ids stand for.  Null texts count as empty."""
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    if different := differing_texts(path, [r["text"] for r in rows.limit(COMPARED).collect()]):
        raise ValueError(f"the rebuilt model encodes {len(different)} texts unlike SentencePiece")

    def run(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        model = piece_model(path)
        for batch in batches:
            for at, texts in text_slices(batch.column("text")):
                ids, ends = model.encode(texts)
                offsets = np.concatenate([[0], ends * 4]).astype(np.int32)
                decoded = model.decode([run.tolist() for run in np.split(ids, ends[:-1])])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(texts)),
                     pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(ids)]),
                     pa.array(decoded, pa.string())], ["doc_id", "ids", "decoded"])

    return rows.mapInArrow(run, "doc_id long, ids binary, decoded string")


def run_piece_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Number and checksum of every document's ids, and the checksum of the decoded text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(read_table(spark, folder, "documents"), path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"),
        F.crc32(F.col("decoded").cast("binary")).alias("decoded_crc32"))
