"""Encode text using a Hugging Face ``tokenizers`` definition file."""

import json
import os
from collections.abc import Callable, Iterable
from itertools import batched, chain
from pathlib import Path
from string import whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfrank.llm.words import to_list_array, offsets

DEFAULT_TOKENIZER = "word_bpe_49k.json"
ENCODE_BATCH_BYTES = (
    4 * 2**20
)  # Text per encode call; large enough that most words repeat within a batch
CACHE_BYTES = 32 * 2**20
TEXT_BATCH_SIZE = 64
TRAILING_PUNCTUATION = '.,;:!?#$%&*)"'

# Normalizers that never cross whitespace, and pre-tokenizers that drop whitespace and split both on it and
# between a letter and TRAILING_PUNCTUATION.
WORDWISE_NORMALIZERS = [
    *({"type": name} for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
WORD_PRE_TOKENIZERS = [
    *({"type": name} for name in ("Whitespace", "BertPreTokenizer")),
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
]


def get_tokenizer_path(
    name: str = DEFAULT_TOKENIZER, directory: str | None = None
) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Produce the same token IDs as ``tokenizers``, without added special tokens, truncation or padding.

    If the definition shows that words are encoded independently, results are kept in a size-bounded word cache
    and only cache misses are tokenized. Otherwise, each text is passed to the tokenizer in full.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.is_wordwise = _is_wordwise(json.loads(definition))
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab() if suffix else {}
        self._word_ends = np.array(
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the token count of each text."""
        if not self.is_wordwise:
            id_lists = self._by_library(texts.to_pylist())
            return id_lists.values.to_numpy(), np.diff(id_lists.offsets.to_numpy())
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        parts = _split_trailing_punctuation(words.dictionary).dictionary_encode()
        part_ids = self._by_cache(parts.dictionary).take(parts.indices)
        id_lists = to_list_array(
            part_ids.offsets.to_numpy()[::2], part_ids.values
        ).take(words.indices)
        return id_lists.values.to_numpy(), np.diff(
            id_lists.offsets.to_numpy()[word_lists.offsets.to_numpy()]
        )

    def _by_cache(self, words: pa.StringArray) -> pa.ListArray:
        if (
            self._words.nbytes + self._ids.nbytes > CACHE_BYTES
        ):  # Evict the newer half; frequent words are cached early
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        # Hashing the few requested words and probing with the cached words is cheaper than the reverse.
        request_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[request_indices[request_indices >= 0]] = np.flatnonzero(
            request_indices >= 0
        )
        use_fast_path = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False) & (
            len(self._word_ends) > 0
        )
        for mask, encode in (
            (use_fast_path, self._by_word_ends),
            (~use_fast_path, self._by_library),
        ):
            misses = np.flatnonzero(mask & (cache_indices < 0))
            cache_indices[misses] = len(self._words) + np.arange(len(misses))
            self._ids = pa.concat_arrays(
                [self._ids, encode(words.take(misses).to_pylist())]
            )
            self._words = pa.concat_arrays([self._words, words.take(misses)])
        return self._ids.take(cache_indices)

    def _by_word_ends(self, words: list[str]) -> pa.ListArray:
        """Encode alphabetic words together and split after each end-of-word token, at half the cost of ``_by_library``.

        Every alphabetic word yields at least one end-of-word token. If there are more such tokens than words,
        bisect the input to isolate the words that yield several.
        """
        ids = self._by_library(
            map(" ".join, batched(words, TEXT_BATCH_SIZE))
        ).values.to_numpy()
        ends = (
            np.flatnonzero(np.isin(ids, self._word_ends)) + 1
            if len(words) != 1
            else [len(ids)]
        )
        if len(ends) == len(words):
            return to_list_array(np.append(0, ends), ids)
        half = len(words) // 2
        return pa.concat_arrays(
            [self._by_word_ends(words[:half]), self._by_word_ends(words[half:])]
        )

    def _by_library(self, texts: Iterable[str]) -> pa.ListArray:
        batches = batched(texts, TEXT_BATCH_SIZE)
        encode = self._tokenizer.encode_batch_fast
        id_lists = [
            encoding.ids
            for batch in batches
            for encoding in encode(list(batch), add_special_tokens=False)
        ]
        return to_list_array(
            offsets([len(ids) for ids in id_lists]),
            np.fromiter(chain.from_iterable(id_lists), np.uint32),
        )


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Broadcast a tokenizer file and return a function that tasks call to get its encoder.

    Executors do not need access to ``path``. Python workers retain broadcast values between tasks, so the encoder
    and its cache are reused.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            os.environ.setdefault(
                "TOKENIZERS_PARALLELISM", "false"
            )  # Each task has a single core
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["definition"]
            )
        return broadcast_state.value["encoder"]

    return get_encoder


def _split_trailing_punctuation(words: pa.StringArray) -> pa.StringArray:
    """Split each word into a stem and a possibly empty suffix of ``TRAILING_PUNCTUATION`` after an ASCII letter.

    Stems repeat more often than punctuated words, which improves the cache hit rate.
    """
    word_lengths, stem_lengths = (
        pc.binary_length(strings).to_numpy()
        for strings in (words, pc.ascii_rtrim(words, TRAILING_PUNCTUATION))
    )
    bounds = offsets(word_lengths)
    data = words.buffers()[2]
    split_indices = np.flatnonzero((stem_lengths > 0) & (stem_lengths < word_lengths))
    last_bytes = (
        np.frombuffer(data, np.uint8)[
            bounds[split_indices] + stem_lengths[split_indices] - 1
        ]
        | 0x20
    )
    split_indices = split_indices[(last_bytes >= ord("a")) & (last_bytes <= ord("z"))]
    part_offsets = bounds.repeat(2)[1:].astype(np.int32)
    part_offsets[2 * split_indices + 1] = (
        bounds[split_indices] + stem_lengths[split_indices]
    )
    return pa.StringArray.from_buffers(2 * len(words), pa.py_buffer(part_offsets), data)


def _is_wordwise(definition: dict) -> bool:
    def get_steps(stage: str, sequence_key: str) -> list[dict]:
        return (
            definition[stage].get(sequence_key, [definition[stage]])
            if definition.get(stage)
            else []
        )

    pre_tokenizers = get_steps("pre_tokenizer", "pretokenizers")
    return (
        all(
            step in WORDWISE_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and any(step in WORD_PRE_TOKENIZERS for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            set(token["content"]).isdisjoint(whitespace + TRAILING_PUNCTUATION)
            for token in definition["added_tokens"]
        )
        and not definition["model"].get("dropout")
    )
