"""Training sequences from the binary parts of each document's length.

A document's tokens are cut into pieces whose lengths are powers of two, the
longest first. Each piece is a whole sequence: nothing is padded, and no
sequence holds two documents. Sequences of one length form a bucket, from
which batches are drawn.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from gaugeflow.llm.scratch import unused_name

LONGEST = 4096
END_ID = 2
_CACHED_WORDS = 1_000_000
#: Latin letters, each lower-cased to one letter, and marks that are tokens of their own after a letter.
_PLAIN = re.compile(r"([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u017f]+)([.,;:!?|*$%&#)]*)").fullmatch
_BYTES_AT_ONCE = 2_000_000


class WordTokenizer:
    """Ids of texts, word by word, for a lower-casing BPE with word ends.

    Such a tokenizer never joins over spaces, so each distinct word is encoded
    once and then looked up. The cache is emptied when it is full, which
    changes nothing but the time.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._tokenizer.encode_special_tokens = True
        # The same model without normalising and splitting, which lower-case letters do not need.
        self._letters = Tokenizer(tokenizer.model)
        self._letters.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        self._ids: dict[str, bytes] = {"": b""}
        vocabulary = tokenizer.get_vocab(with_added_tokens=False)
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text; call it with some million characters at once."""
        words = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        ends = words.offsets.to_numpy().astype("int64") - words.offsets[0].as_py()
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        place = coded.indices.to_numpy()
        if len(self._ids) > _CACHED_WORDS:
            self._ids = {"": b""}
        found = list(map(self._ids.get, distinct))
        new = [i for i, ids in enumerate(found) if ids is None]
        self._learn([distinct[i] for i in new])
        for i in new:
            found[i] = self._ids[distinct[i]]
        size = np.fromiter(map(len, found), "int32", len(found)) // 4
        first = np.cumsum(size, dtype="int32") - size
        sizes = size[place]
        after = np.cumsum(sizes, dtype="int32")
        take = np.repeat(first[place] - after + sizes, sizes)
        take += np.arange(len(take), dtype="int32")
        ids = np.frombuffer(b"".join(found), "<u4")[take]
        cuts = np.append(0, after)[ends]
        return [ids[a:b] for a, b in pairwise(cuts.tolist())]

    def _learn(self, words: list[str]) -> None:
        """Encode new words; those of Latin letters and closing marks by these two parts."""
        known, plain, stems, marks, others = self._ids, [], [], [], []
        for word in words:
            if parts := _PLAIN(word):
                plain.append(word)
                stems.append(parts[1].lower())
                marks.append(parts[2])
            else:
                others.append(word)
        self._learn_plain([s for s in set(stems) if s not in known])
        self._learn_any([w for w in {*marks, *others} if w not in known])
        for word, stem, mark in zip(plain, stems, marks, strict=True):
            known[word] = known[stem] + known[mark] if mark else known[stem]

    def _learn_plain(self, stems: list[str]) -> None:
        """Encode words of lower-case letters many at a time; each has one token that ends it."""
        groups = [stems[i : i + 64] for i in range(0, len(stems), 64)]
        for some in (groups[i : i + 64] for i in range(0, len(groups), 64)):
            encoded = self._letters.encode_batch_fast(list(map(" ".join, some)), add_special_tokens=False)
            for group, got in zip(some, encoded, strict=True):
                ids = np.array(got.ids, "<u4")
                raw, start = ids.tobytes(), 0
                for stem, end in zip(group, np.flatnonzero(self._ends_word[ids]).tolist(), strict=True):
                    self._ids[stem] = raw[start : 4 * end + 4]
                    start = 4 * end + 4

    def _learn_any(self, words: list[str]) -> None:
        for some in (words[i : i + 4096] for i in range(0, len(words), 4096)):
            got = self._tokenizer.encode(some, is_pretokenized=True, add_special_tokens=False)
            ids, owner = np.array(got.ids, "<u4"), np.array(got.word_ids, "int64")
            ends = np.searchsorted(owner, np.arange(len(some) + 1))
            for i, word in enumerate(some):
                self._ids[word] = ids[ends[i] : ends[i + 1]].tobytes()


@lru_cache(maxsize=2)
def load_word_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, loaded once in each Python worker."""
    return WordTokenizer(Tokenizer.from_file(path))


def binary_lengths(n: int, longest: int = LONGEST) -> list[int]:
    """``n`` as powers of two up to ``longest``, falling."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, text: str = "text", longest: int = LONGEST, end_id: int = END_ID
) -> DataFrame:
    """One row for each piece of each document, with the other columns of ``docs``.

    The text column gives way to a struct column ``piece``: ``start`` (the
    document's ids before the piece), ``length``, ``doc_tokens`` and ``ids``
    (little-endian unsigned 32-bit). ``end_id`` closes each document, so a
    NULL or empty text is one piece of one id. ``longest`` is a power of two.
    """
    item = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("ids", pa.binary())])

    def pieces(ids: np.ndarray) -> list[dict]:
        ids = np.append(ids, end_id).astype("<u4")
        rows, start = [], 0
        for length in binary_lengths(len(ids), longest):
            part = ids[start : start + length].tobytes()
            rows.append({"start": start, "length": length, "doc_tokens": len(ids), "ids": part})
            start += length
        return rows

    @F.arrow_udf("array<struct<start:long,length:long,doc_tokens:long,ids:binary>>")
    def cut(texts: pa.Array) -> pa.Array:
        tokenizer = load_word_tokenizer(tokenizer_path)
        texts = pc.fill_null(texts, "")
        group = np.cumsum(pc.binary_length(texts).to_numpy()) // _BYTES_AT_ONCE
        starts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
        parts = [
            pa.array(map(pieces, tokenizer.encode(texts[start:end])), pa.list_(item)) for start, end in pairwise(starts)
        ]
        return pa.concat_arrays(parts)

    others = [c for c in docs.columns if c.lower() != text.lower()]
    name = unused_name(docs.select(*others), "piece")
    return docs.select(*others, F.explode(cut(text)).alias(name))


def write_buckets(pieces: DataFrame, path: str, piece: str = "piece") -> None:
    """Write sequences to one folder for each length, from which batches are drawn."""
    pieces.withColumn("bucket", F.col(piece)["length"]).write.partitionBy("bucket").parquet(path)
