"""Fast whole-corpus encoding with a word-level BPE tokenizer file.

The tokenizer lower-cases, drops white space and encodes each run of letters,
each digit and each run of other characters on its own. Tokens of a text are
therefore the tokens of its runs in order, and a worker needs to encode each
distinct run once. Runs of plain characters (ASCII and the accented letters of
Latin-1) are found here; everything else, special strings included, is handed
to the tokenizers library one unbroken stretch at a time, and split into runs
only to count the tokens of its prefixes.
"""

from __future__ import annotations

import json
import os
import re
import struct
import sys
from bisect import bisect_right
from itertools import accumulate
from operator import sub
from unicodedata import is_normalized, normalize

import numpy as np
import regex
from tokenizers import Tokenizer

LETTERS = "a-zß-öø-ÿ"
RUNS = re.compile(rf"'(?:s|t|re|ve|m|ll|d)|[{LETTERS}]+|[0-9]|[\t\n\r ]+|[^\t\n\r 0-9{LETTERS}]+")
PLAIN = re.compile(r"[\t\n\r\x20-~À-ÖØ-öø-ÿ]*")
STRETCHES = re.compile(r"[\t\n\r ]+|[^\t\n\r ]+")
SPECIAL_START = "<|"
# The runs of any text once it is composed and lower-cased, and the characters that may be composed with each other.
ALL_RUNS = regex.compile(r"'(?:s|t|re|ve|m|ll|d)|\p{L}+|\p{N}|\p{White_Space}+|[^\p{White_Space}\p{L}\p{N}]+")
CLUSTERS = regex.compile(r"\X")
BLANK = regex.compile(r"\p{White_Space}")

# Pairs of tokens, and bytes of runs with their values, remembered per worker; beyond this the memory starts afresh.
MAX_REMEMBERED = 1_000_000
MAX_REMEMBERED_BYTES = 128 << 20
# What an entry takes besides its characters; longer runs hardly ever come back.
ENTRY_BYTES = 200
LONG_RUN = 200


def runs_of(text: str) -> list[str]:
    """The separately encoded runs of a text and the white space between them, in order."""
    if PLAIN.fullmatch(text) and SPECIAL_START not in text:
        return RUNS.findall(text.lower())
    runs: list[str] = []
    for stretch in STRETCHES.findall(text):
        if PLAIN.fullmatch(stretch) and SPECIAL_START not in stretch:
            runs += RUNS.findall(stretch.lower())
        else:
            runs.append(stretch)
    return runs


def byte_symbols() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(256, 512))
    return {b: chr(b) if b in printable else chr(next(spare)) for b in range(256)}


class Remembered(dict):
    """Values by run, computed when first asked for and held up to a fixed size; long runs are computed each time."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute
        self.held = 0

    def __missing__(self, run: str) -> bytes:
        value = self.compute(run)
        if len(run) > LONG_RUN:
            return value
        if self.held > MAX_REMEMBERED_BYTES:
            self.clear()
            self.held = 0
        self.held += ENTRY_BYTES + len(run) + len(value)
        self[run] = value
        return value


class WordBpe:
    """Token ids and prefix token counts of texts, for one tokenizer file."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.symbols = byte_symbols()
        self.ids = Remembered(self._ids)
        self.deltas = Remembered(self._deltas)
        with open(path, encoding="utf-8") as f:
            content = json.load(f)
        model = content["model"]
        special = "|".join(re.escape(t["content"]) for t in content["added_tokens"])
        self.special = re.compile(f"({special})" if special else "((?!))")
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.ranks = {(a, b): rank for rank, (a, b) in enumerate(pairs)}
        self.made_of = {a + b: (a, b) for a, b in reversed(self.ranks)}
        self.end = model["end_of_word_suffix"]
        self.known = set(model["vocab"])
        self.longest = max(map(len, self.known))
        self.adjacent: dict[tuple[str, str], bool] = {}

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        ids = self.ids
        return b"".join([ids[run] for run in runs_of(text)])

    def prefix_deltas(self, text: str) -> bytes:
        """For each character, the change in the token count of the prefix that ends with it.

        Little-endian signed 16-bit integers; their running sum is the token
        count of every prefix, their sum that of the whole text.
        """
        deltas = self.deltas
        return b"".join([deltas[run] for run in runs_of(text)])

    def _library(self, text: str):
        return self.tokenizer.encode(text, add_special_tokens=False)

    def _ids(self, run: str) -> bytes:
        if run[0] in "\t\n\r ":
            return b""
        if PLAIN.fullmatch(run) and SPECIAL_START not in run:
            tokens = self.model.tokenize(run.encode().decode("latin-1").translate(self.symbols))
            return np.array([t.id for t in tokens], "<u4").tobytes()
        return np.array(self._library(run).ids, "<u4").tobytes()

    def _deltas(self, run: str) -> bytes:
        if run[0] in "\t\n\r ":
            return bytes(2 * len(run))
        if not PLAIN.fullmatch(run) or SPECIAL_START in run:
            counts = self._stretch_prefixes(run)
            counts[-1] = len(self._library(run).ids)
        elif run[0] == "'" and run[1:].isalpha():
            counts = self._library_prefixes(run)
        else:
            counts = self._prefix_counts(run)
        return struct.pack(f"<{len(counts)}h", *map(sub, counts, [0, *counts]))

    def _library_prefixes(self, run: str) -> list[int]:
        return [len(self._library(run[:i]).ids) for i in range(1, len(run) + 1)]

    def _stretch_prefixes(self, stretch: str) -> list[int]:
        """Token counts of all prefixes of an unbroken stretch; a special string is ordinary text until its last character."""
        parts = self.special.split(stretch)
        counts, before = [], 0
        for text, special in zip(parts[::2], [*parts[1::2], ""]):
            inside = self._text_prefixes(text + special[:-1])
            counts += [before + n for n in inside]
            before += inside[len(text) - 1] if text else 0
            if special:
                before += 1
                counts.append(before)
        return counts

    def _text_prefixes(self, text: str) -> list[int]:
        """Token counts of all prefixes of a text without special strings, run by run."""
        lower = lambda t: "".join(c.lower() for c in normalize("NFC", t))
        clusters = text if is_normalized("NFC", text) else CLUSTERS.findall(text)
        lowered = [lower(c) for c in clusters]
        whole = "".join(lowered)
        counts, begins = [0], [0]
        for run in ALL_RUNS.findall(whole):
            if BLANK.match(run):
                own = [0] * len(run)
            elif run[0] == "'" and run[1:].isalpha():
                own = self._library_prefixes(run)
            else:
                own = self._prefix_counts(run)
            before = counts[-1]
            counts += [before + n for n in own]
            begins.append(len(counts) - 1)
        found, at = [], 0
        for cluster, shown in zip(clusters, lowered):
            for i in range(1, len(cluster)):
                part = lower(cluster[:i])
                if shown.startswith(part):
                    found.append(counts[at + len(part)])
                else:
                    # Not yet composed as in the whole text: encoded anew from the run before the last.
                    begin = begins[max(0, bisect_right(begins, max(0, at - 1)) - 2)]
                    found.append(counts[begin] + len(self._library(whole[begin:at] + part).ids))
            at += len(shown)
            found.append(counts[at])
        return found

    def _prefix_counts(self, run: str) -> list[int]:
        """Token counts of all prefixes of a run, by dynamic programming.

        A prefix's encoding is a shorter prefix's encoding plus one last token,
        namely the token that merging would leave beside the one before it.
        ``last`` and ``count`` hold the encodings that may still grow; a prefix
        that ends the text closes with an end-of-word token instead.
        """
        symbols = run.encode().decode("latin-1").translate(self.symbols)
        known, apart, end = self.known, self._stay_apart, self.end
        last, count, counts = [""], [0], []
        for i in range(1, len(symbols) + 1):
            starts = range(i - 1, max(0, i - self.longest) - 1, -1)
            for start in starts:
                token = symbols[start:i] + end
                if token in known and apart(last[start], token):
                    counts.append(count[start] + 1)
                    break
            for start in starts:
                token = symbols[start:i]
                if token in known and apart(last[start], token):
                    last.append(token)
                    count.append(count[start] + 1)
                    break
        if len(symbols) == len(run):
            return counts
        return [counts[end - 1] for end in accumulate(len(c.encode()) for c in run)]

    def _edge(self, token: str, side: int) -> list[tuple[str, int]]:
        """The parts a token had at one end while it was being merged, each with the rank of the merge that used it up."""
        edge, until = [], sys.maxsize
        while True:
            edge.append((token, until))
            if token not in self.made_of:
                return edge
            pair = self.made_of[token]
            token, until = pair[side], self.ranks[pair]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging would leave these two tokens side by side.

        It would not if some part at the end of ``left`` merges with some part
        at the start of ``right`` before either is used up inside its own
        token. Among equal ranks the leftmost pair merges first.
        """
        if not left:
            return True
        found = self.adjacent.get((left, right))
        if found is None:
            if len(self.adjacent) >= MAX_REMEMBERED:
                self.adjacent.clear()
            starts = self._edge(right, 0)
            found = self.adjacent[left, right] = not any(
                (rank := self.ranks.get((a, b), sys.maxsize)) < a_until and rank <= b_until and rank < sys.maxsize
                for a, a_until in self._edge(left, 1)
                for b, b_until in starts
            )
        return found


_loaded: dict[str, WordBpe] = {}


def load(path: str) -> WordBpe:
    """The encoder of a tokenizer file; a worker process loads each file once."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in _loaded:
        _loaded[path] = WordBpe(path)
    return _loaded[path]


def forget_runs() -> None:
    """Free what the encoders of this worker remember; they stay usable."""
    for bpe in _loaded.values():
        for remembered in (bpe.ids, bpe.deltas):
            remembered.clear()
            remembered.held = 0


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """A tokenizer file's path; the folder defaults to the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
