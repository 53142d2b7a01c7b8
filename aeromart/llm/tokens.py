"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import json
import os
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from aeromart.llm.batches import slice_batches
from aeromart.llm.expressions import null_to_empty

TOKEN_ID_DTYPE = np.dtype("<u4")

# Pre-tokenization regex that byte-level BPE tokenizers apply before merging bytes.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# tiktoken's regex engine fails on unbroken runs of about a million characters.
_MAX_FAST_PATH_LENGTH = 500_000


def default_tokenizer_file() -> str:
    """Return the path of the 50,257-token byte-level BPE tokenizer in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    max_seq_length: int,
    eos_token_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document and return one row per chunk.

    The output has the document id, `piece`, `start`, `length` and `ids` (little-endian uint32).
    `eos_token_id` is appended to every document, so null or empty text yields one token. Only
    documents longer than `max_seq_length` tokens are split, and only the first chunk may be
    partial. Text is never truncated.

    Rows with null or duplicate ids are chunked independently, other columns are ignored, and empty
    input yields no rows. `tokenizer_file` must be in the `tokenizers` package format and is
    broadcast to the executors.
    """
    if max_seq_length < 1:
        raise ValueError("a sequence must hold at least one token")
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(
        _read_vocabulary(tokenizer_file)
    )

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        eos = np.array([eos_token_id], TOKEN_ID_DTYPE)
        for batch in slice_batches(batches):
            chunks = [
                (row_index, *chunk)
                for row_index, text in enumerate(batch["text"].to_pylist())
                for chunk in _chunk_token_ids(
                    np.concatenate([_encode(text, vocabulary_bc.value), eos]),
                    max_seq_length,
                )
            ]
            row_indices, chunk_indices, starts, lengths, token_ids = zip(*chunks)
            columns = [
                batch["id"].take(row_indices),
                pa.array(chunk_indices, pa.int32()),
                starts,
                lengths,
                token_ids,
            ]
            yield pa.record_batch(columns, ["id", "piece", "start", "length", "ids"])

    texts = docs.select(docs[id_col].alias("id"), null_to_empty(text_col).alias("text"))
    schema = (
        f"id {texts.dtypes[0][1]}, piece int, start bigint, length bigint, ids binary"
    )
    return texts.mapInArrow(tokenize_batches, schema).withColumnRenamed("id", id_col)


def _chunk_token_ids(
    token_ids: np.ndarray, max_seq_length: int
) -> Iterator[tuple[int, int, int, bytes]]:
    end_offsets = range(
        (len(token_ids) - 1) % max_seq_length + 1, len(token_ids) + 1, max_seq_length
    )
    for chunk_index, end in enumerate(end_offsets):
        start = max(0, end - max_seq_length)
        yield chunk_index, start, end - start, token_ids[start:end].tobytes()


def _read_vocabulary(tokenizer_file: str) -> dict:
    """Load a tokenizer's `definition`, its special tokens and, for plain byte-level BPE, `ranks`."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    config = json.loads(definition)
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = (
        _byte_ranks(config["model"]["vocab"], special_tokens)
        if _is_plain_bpe(config)
        else None
    )
    return {"definition": definition, "ranks": ranks, "specials": special_tokens}


def _encode(text: str, vocabulary: dict) -> np.ndarray:
    """Encode `text` as token ids. Given ranks, tiktoken yields the same ids three times as fast.

    Encoders are cached in the broadcast `vocabulary`, so each is built once per worker process.
    """
    if vocabulary["ranks"] and len(text) <= _MAX_FAST_PATH_LENGTH:
        if "fast" not in vocabulary:
            vocabulary["fast"] = tiktoken.Encoding(
                "byte-level",
                pat_str=_BYTE_LEVEL_SPLIT,
                mergeable_ranks=vocabulary["ranks"],
                special_tokens=vocabulary["specials"],
            )
        return vocabulary["fast"].encode_to_numpy(text, allowed_special="all")
    if "general" not in vocabulary:
        vocabulary["general"] = Tokenizer.from_str(vocabulary["definition"])
    return np.array(
        vocabulary["general"].encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
    )


def _is_plain_bpe(config: dict) -> bool:
    """Check that a tokenizer uses only the standard byte-level regex and BPE merges in id order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    if model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel":
        return False
    unsupported_options = [
        *(config.get(step) for step in ("normalizer", "truncation", "padding")),
        *(
            model.get(key)
            for key in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        ),
        pre_tokenizer["add_prefix_space"] or not pre_tokenizer.get("use_regex", True),
    ]
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return not any(unsupported_options) and merged_ids == sorted(set(merged_ids))


def _byte_ranks(
    vocabulary: dict[str, int], special_tokens: dict[str, int]
) -> dict[bytes, int]:
    """Map each non-special token's raw bytes to its rank by inverting the byte-to-Unicode mapping.

    Printable non-space bytes map to themselves, and the rest to code points starting at 256.
    """
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    byte_decoder = dict(enumerate(non_printable, start=256))
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary.items()
        if token not in special_tokens
    }
