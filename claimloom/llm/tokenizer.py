"""Encode documents as SentencePiece token ids and decode them back to text."""

from __future__ import annotations

import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from claimloom.llm.arrays import Columns, get_list_offsets, build_list_array
from claimloom.llm.blocks import Block, BlockedTable
from claimloom.llm.piece_model import UNKNOWN_SURFACE, PieceModel
from claimloom.llm.viterbi import Segmenter

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
# Limits the size of the broadcast automaton, which has at most one state (up to 1 KB) per vocabulary byte.
MAX_VOCABULARY_BYTES = 1024 * 1024


@dataclass(frozen=True)
class PieceTokenizer:
    """Produces the same token ids as SentencePiece, without BOS and EOS tokens.

    The one exception is U+2581. SentencePiece treats it as a space, which is lossy; this tokenizer
    encodes it as bytes so that every text round-trips exactly.
    """

    model: PieceModel

    @classmethod
    def from_file(cls, path: str | None = None) -> PieceTokenizer:
        """Load a model on the driver, by default from the directory in ``TOKENIZER_DIR``."""
        model_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
        )
        return cls(PieceModel.parse(model_path.read_bytes()))

    def __post_init__(self):
        if sum(map(len, self.model.surfaces)) > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"the pieces may have at most {MAX_VOCABULARY_BYTES} bytes together"
            )

    def encode(self, documents: DataFrame) -> DataFrame:
        """Return doc_id, ids, n_tokens and round_trip (whether the ids decode to the original text).

        Produces one row per row of ``documents`` (doc_id, text; other columns are ignored), including rows
        with a null or duplicate doc_id. Text is never truncated; null or empty text yields no tokens.
        Ties between unigram paths go to the path with the longer final piece.
        """
        sc = documents.sparkSession.sparkContext
        segmenter = sc.broadcast(Segmenter(self.model))
        surfaces = sc.broadcast(self._surfaces())
        prefix = self.model.prefix

        def encode_block(block: Block) -> Columns:
            texts = block.texts()
            ids = segmenter.value.segment(
                [prefix + text if text else text for text in texts]
            )
            return {
                "doc_id": block.rows["doc_id"],
                "ids": ids,
                "n_tokens": ids.value_lengths(),
                "round_trip": list(
                    map(bytes.__eq__, texts, _decode_ids(ids, surfaces.value, prefix))
                ),
            }

        schema = "doc_id long, ids array<int>, n_tokens long, round_trip boolean"
        return BlockedTable.of(documents.select("doc_id", "text")).map(
            encode_block, schema
        )

    def decode(self, encoded: DataFrame) -> DataFrame:
        """Return doc_id and text for each row of ``encoded`` (doc_id, ids; other columns are ignored).

        A null or empty list decodes to an empty string, and control pieces are skipped. Null and
        out-of-vocabulary ids decode to U+2047 with a space on each side; invalid UTF-8 becomes U+FFFD.
        """
        surfaces = encoded.sparkSession.sparkContext.broadcast(self._surfaces())
        prefix = self.model.prefix

        def decode_block(block: Block) -> Columns:
            texts = _decode_ids(
                block.rows["ids"].combine_chunks(), surfaces.value, prefix
            )
            return {
                "doc_id": block.rows["doc_id"],
                "text": [text.decode(errors="replace") for text in texts],
            }

        return BlockedTable.of(encoded.select("doc_id", "ids"), "ids").map(
            decode_block, "doc_id long, text string"
        )

    def _surfaces(self) -> pa.BinaryArray:
        """Return the surface form of each id, followed by the fallback for out-of-range ids."""
        return pa.array([*self.model.surfaces, UNKNOWN_SURFACE], pa.binary())


def _decode_ids(
    ids: pa.ListArray, surfaces: pa.BinaryArray, prefix: bytes
) -> list[bytes]:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    surface_indices = np.where(
        (flat_ids >= 0) & (flat_ids < len(surfaces)), flat_ids, len(surfaces) - 1
    )
    joined = pc.binary_join(
        build_list_array(surfaces.take(surface_indices), get_list_offsets(ids)), b""
    )
    return [text.removeprefix(prefix) for text in joined.to_pylist()]
