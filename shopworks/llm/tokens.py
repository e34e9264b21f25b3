"""Token ids of whole texts, through a cache of the pieces that a tokenizer splits off anyway.

Byte-pair tokenizers first cut a text into short pieces (a word with its leading blank, a run of
punctuation) and then encode each piece on its own.  Words and pieces of natural text repeat, so each
distinct word of some texts is cut once, each piece is encoded once per Python worker, and the ids of the
texts are put together from them.  This holds for texts whose characters the cutting rules below treat
exactly as the tokenizer does (Latin script and ASCII controls); any other text is encoded whole.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Stands between texts that are cut together.  It is white space to the patterns, and no such text contains it.
BOUND = "\x1f"
#: Stands before the first word of a text; no such text contains it either.
FIRST = "\x1e"
#: What stands for ``BOUND`` among the ids; no vocabulary is that large.
BOUND_ID = 0xFFFFFFFF
CONTRACTION = "'(?:s|t|re|ve|m|ll|d)"
#: Pieces of byte-level vocabularies, where blanks belong to the piece that follows.
BYTE_PIECES = re.compile(rf"{CONTRACTION}| ?[^\W_]+| ?(?:[^\w\s]|_)+|[^\S{BOUND}]+(?!\S)|[^\S{BOUND}]+|{BOUND}")
#: Pieces of lower-cased word vocabularies, which drop white space.
WORD_PIECES = re.compile(rf"{CONTRACTION}|[^\W_]+|(?:[^\w\s]|_)+|{BOUND}")
#: Characters for which the patterns above may differ from the tokenizer's own.
OTHER_SCRIPT = re.compile("[^\x00-\x1b\x20-˿]")
#: A blank amid white space.
BLANK_RUN = re.compile(r"\s \s")


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids."""

    #: Pieces after which a worker starts a new cache; those of the last one that are used again move over.
    MOST_PIECES = 250_000
    #: Characters that are split into words at a time.
    MOST_CHARACTERS = 1 << 22

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        #: Names of control tokens; the tokenizer finds them anywhere in a text, so such a text is encoded whole.
        self.controls = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.words_only = self.tokenizer.normalizer is not None  # lower case, white space dropped
        self.cut = (WORD_PIECES if self.words_only else BYTE_PIECES).findall
        # Many pieces are encoded in one go, with a mark between them that is a token of its own.
        self.mark = " 0 " if self.words_only else "\n"
        self.mark_ids = self._ids([self.mark])[0]
        self.older: dict[str, bytes] = {}
        self.pieces = self._new_cache()

    def _new_cache(self) -> dict[str, bytes]:
        return {BOUND: array("I", [BOUND_ID]).tobytes()}

    def _ids(self, texts: Sequence[str]) -> list[bytes]:
        return [array("I", e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: set[str]) -> None:
        """Bring the given pieces into the cache."""
        if len(self.pieces) > self.MOST_PIECES:
            self.older, self.pieces = self.pieces, self._new_cache()
        missing = pieces.difference(self.pieces)
        known = [x for x in missing if x in self.older]
        self.pieces.update(zip(known, map(self.older.__getitem__, known)))
        missing.difference_update(known)
        mark = self.mark.strip(" ")
        alone = [x for x in missing if mark in x or x.isspace()]
        self.pieces.update(zip(alone, self._ids(alone)))
        others = list(missing.difference(alone))
        groups = [others[i : i + 256] for i in range(0, len(others), 256)]
        for group, ids in zip(groups, self._ids([self.mark.join(x) for x in groups])):
            ends = (4 * np.flatnonzero(np.frombuffer(ids, "<u4") == np.frombuffer(self.mark_ids, "<u4"))).tolist()
            self.pieces.update(zip(group, [ids[a:z] for a, z in zip([0, *(x + 4 for x in ends)], [*ends, len(ids)])]))

    def _from_pieces(self, texts: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of texts, each closed by ``BOUND``, in one array, and where those of each text start and end."""
        found = self.cut(texts)
        self._learn(set(found))
        ids = np.frombuffer(b"".join(map(self.pieces.__getitem__, found)), "<u4")
        ends = np.flatnonzero(ids == BOUND_ID)
        return ids, np.concatenate([[0], ends + 1])[:-1], ends

    def _from_words(self, texts: list[str]) -> list[bytes]:
        """Ids of texts that may be cut before every blank."""
        if not texts:
            return []
        # The first word of a text has no blank before it, which sets it apart from the same word elsewhere.
        split = pc.split_pattern(pa.array([FIRST + x for x in texts], pa.large_string()), " ")
        words = split.flatten().dictionary_encode()
        blank = "" if self.words_only else " "
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words.dictionary)], words.dictionary), pa.scalar(BOUND + blank, pa.large_string()))[0].as_py()
        ids, starts, ends = self._from_pieces((blank + joined).replace(blank + FIRST, "") + BOUND)
        word = words.indices.to_numpy()
        lengths = (ends - starts)[word]
        after = np.concatenate([[0], np.cumsum(lengths)])  # ids before each word
        ids = ids[np.repeat(starts[word] - after[:-1], lengths) + np.arange(after[-1])]
        bounds = after[split.offsets.to_numpy()].tolist()
        return [ids[a:z].tobytes() for a, z in zip(bounds, bounds[1:])]

    def encode(self, texts: Sequence[str | None]) -> list[bytes]:
        """Ids of each text (NULL counts as empty), a few at a time, as their words take many times their size."""
        out, start, size = [], 0, 0
        for end, text in enumerate(texts, 1):
            size += len(text or "")
            if size > self.MOST_CHARACTERS or end == len(texts):
                out += self._encode(texts[start:end])
                start, size = end, 0
        return out

    def _encode(self, texts: Sequence[str | None]) -> list[bytes]:
        whole, runs, split = {}, {}, {}
        for i, text in enumerate(texts):
            if not text:
                continue
            plain = text.lower() if self.words_only else text
            if OTHER_SCRIPT.search(text) or any(x in text or x in plain for x in self.controls):
                whole[i] = text
            elif not self.words_only and BLANK_RUN.search(text):  # cut inside, so its parts cannot be looked up alone
                runs[i] = text
            else:
                split[i] = plain
        out = dict.fromkeys(range(len(texts)), b"")
        out.update(zip(whole, self._ids(list(whole.values()))))
        ids, starts, ends = self._from_pieces(BOUND.join([*runs.values(), ""]))
        out.update(zip(runs, [ids[a:z].tobytes() for a, z in zip(starts.tolist(), ends.tolist())]))
        out.update(zip(split, self._from_words(list(split.values()))))
        return list(out.values())


_encoders: dict[str, TextEncoder] = {}


def text_encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker for a tokenizer file, kept between tasks."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]


def drop_encoders() -> None:
    """Free the caches of this Python worker, which Spark reuses for stages that encode nothing."""
    _encoders.clear()


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
