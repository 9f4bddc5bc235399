"""Tokenize texts into token ids using a vocabulary file from the ``tokenizers`` library.

Most words in a corpus are repeats. If a tokenizer is known never to merge across certain boundaries,
texts are split there and each distinct piece is encoded once. Otherwise texts are encoded whole.
"""

import json
import os
import string
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillcast.llm.arrays import (
    chunks,
    flatten_bytes,
    byte_membership_mask,
    to_string_array,
)

ID_TYPE = np.dtype("<u4")

_MEMO_SCHEMA = pa.schema({"piece": pa.large_string(), "ids": pa.binary()})
_MEMO_BYTES = 44 * 1024 * 1024
_MEMO_CHUNKS = 256
_CALL_BYTES = 4096

# Normalizer and pre-tokenizer steps that never cross a word boundary, with their relevant settings.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
)


def vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes documents on executors, appending ``end_id`` but no other special tokens.

    A special token that appears literally in a text, such as ``<|endoftext|>``, is encoded as its id.
    With ``specials_as_text`` it is treated as plain text, so a document cannot inject an
    end-of-document token. The vocabulary is read once and broadcast, so executors do not need the file.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        end_id: int,
        specials_as_text: bool = False,
    ):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.end_id = end_id
        self.max_id = max(end_id, *tokenizer.get_vocab().values())
        self._specials_as_text = specials_as_text
        self._marks = _get_split_punctuation(json.loads(tokenizer.to_str()))
        # Workers reuse their copy of a broadcast variable, so the cache persists across tasks.
        memo = _MEMO_SCHEMA.empty_table()
        self._state = spark.sparkContext.broadcast(
            {"tokenizer": tokenizer, "memo": memo}
        )

    def encode_batches(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield ``doc_id`` values, token ids and offsets for each size-limited chunk of documents."""
        for batch in batches:
            for chunk in chunks(batch["text"]):
                yield batch["doc_id"][chunk], *self.encode(batch["text"][chunk])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the per-text offsets."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._marks is not None:
            is_boundary[1:-1] = _find_word_boundaries(data, self._marks)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        pieces = to_string_array(data, boundaries).dictionary_encode()
        encoded = self._encode_pieces(pieces.dictionary)
        id_bytes, piece_offsets = flatten_bytes(encoded.take(pieces.indices))
        offsets = (
            piece_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize
        )
        ids = np.insert(id_bytes.view(np.uint32), offsets[1:], self.end_id)
        return ids.astype(ID_TYPE, copy=False), offsets + np.arange(len(offsets))

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of distinct pieces as bytes, using cached results where available."""
        state = self._state.value
        # This setting is lost when the tokenizer is serialized and sent to a worker.
        state["tokenizer"].encode_special_tokens = self._specials_as_text
        piece_indices = pc.index_in(state["memo"]["piece"], pieces)
        hits = piece_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(pieces)), hits)
        new_entries = _encoded(state["tokenizer"], pieces.take(misses))
        ids = [
            *state["memo"]["ids"].filter(piece_indices.is_valid()).chunks,
            *new_entries["ids"].chunks,
        ]
        state["memo"] = _trim_cache(pa.concat_tables([state["memo"], new_entries]))
        return pa.concat_arrays(ids).take(np.argsort(np.concatenate([hits, misses])))


def _trim_cache(memo: pa.Table) -> pa.Table:
    """Limit the cache size by evicting the newest entries, since frequent pieces appear early."""
    while memo.nbytes > _MEMO_BYTES:
        memo = memo[: len(memo) * 3 // 4]
    return memo.combine_chunks() if memo["ids"].num_chunks > _MEMO_CHUNKS else memo


def _encoded(tokenizer: Tokenizer, pieces: pa.Array) -> pa.Table:
    # Disable tokenizer parallelism by default, as Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    ids = []
    for chunk in chunks(pieces, _CALL_BYTES):
        texts = pieces[chunk].to_numpy(zero_copy_only=False).tolist()
        encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids += [array("I", encoding.ids).tobytes() for encoding in encodings]
    return pa.table([pieces, pa.array(ids, pa.binary())], schema=_MEMO_SCHEMA)


def _get_split_punctuation(config: dict) -> bytes | None:
    """Return the punctuation that is safe to split on after a word, or None if splitting is unsafe."""

    def matches_any(step: dict, known_steps: Iterable[dict]) -> bool:
        return any(settings.items() <= step.items() for settings in known_steps)

    steps = []
    for stage, steps_key in (
        ("normalizer", "normalizers"),
        ("pre_tokenizer", "pretokenizers"),
    ):
        if config[stage]:
            steps += config[stage].get(steps_key, [config[stage]])
    splitters = [step for step in steps if not matches_any(step, _LOCAL_STEPS)]
    added_tokens = config["added_tokens"]
    reserved_chars = "".join(token["content"] for token in added_tokens)
    if (
        [matches_any(step, _WORD_SPLITTERS) for step in splitters] != [True]
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(map(str.isspace, reserved_chars))
        or config["model"].get("dropout")
    ):
        return None
    return "".join(
        char for char in string.punctuation if char not in reserved_chars
    ).encode()


def _find_word_boundaries(data: np.ndarray, punctuation: bytes) -> np.ndarray:
    """Return a mask, over all bytes but the first, of those preceded by a guaranteed token boundary.

    A boundary is guaranteed where whitespace follows a visible character, where punctuation follows
    a letter, and after a line feed between two visible characters.
    """
    is_visible = (data > 0x20) & (data < 0x7F)
    # U+00C0 to U+07FF take two bytes in UTF-8, and none of them is whitespace.
    is_lead_byte = (data >= 0xC3) & (data <= 0xDF)
    is_visible |= is_lead_byte
    is_visible[1:] |= is_lead_byte[:-1]
    is_letter = byte_membership_mask(data, string.ascii_letters.encode())
    is_line_feed = data == ord("\n")

    is_boundary = is_visible[:-1] & (is_line_feed[1:] | (data[1:] == ord(" ")))
    is_boundary |= is_letter[:-1] & byte_membership_mask(data, punctuation)[1:]
    is_boundary[1:] |= is_visible[:-2] & is_line_feed[1:-1] & is_visible[2:]
    return is_boundary
