"""Byte-pair encoding and decoding by depth-first traversal of a trie of distinct words.

In a byte-pair encoding, the last token of a prefix fixes the encoding of the
whole prefix: drop that token and look at the shorter prefix. The last token
is the only one that ends there and may stand behind the shorter prefix's own
last token. So every trie node keeps just its last token, words that share a
prefix share its nodes, and each node is computed once.

Words arrive sorted, which makes the traversal a stack: going from one word to
the next keeps the nodes of their common prefix. Only words that the worker does
not remember are encoded. Plain texts are cut at blanks, which is quick; what
stands between two blanks is cut into words and signs when it is first met.

The tokenizer file is of the word kind: lower-cased text, no white space in
tokens, and a mark on the last symbol of each word.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from attendance.llm.shared import kept, map_texts, texts_of

# Characters on which every Unicode version agrees about case, classes and composition.
PLAIN = re.compile(r"[\t\n\r -^`-~\u00a0-\u00a9\u00ab\u00ac\u00ae-\u00b1\u00b4\u00b6-\u00b8\u00bb\u00bf-\u012f"
                   r"\u0139-\u0148\u014a-\u017e\u2010-\u2027]*\Z")
PLAIN_PIECE = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|[^\s\w]+")
KEPT_WORDS = 300_000      # words whose encoding a worker remembers
KEPT_PAIRS = 1_000_000
NEVER = 1 << 60           # the rank of two symbols that are not merged
BATCH_CHARS = 1_000_000   # texts of about this size together are one traversal
ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others follow from U+0100 on.
    """
    own = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + n) for n, b in enumerate(others)}


class TrieEncoder:
    """Encodes distinct words with a vocabulary and merge list."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], end: str):
        self.vocab, self.end = vocab, end
        self.rank = {tuple(m): n for n, m in reversed(list(enumerate(merges)))}
        # Every beginning of a token, and every symbol, with the tokens it ends in once they are looked up.
        self.heads: dict[str, tuple] = dict.fromkeys((t[:n] for t in vocab for n in range(1, len(t) + 1)), ())
        self.heads |= dict.fromkeys((c + mark for c in byte_letters().values() for mark in ("", end)), ())
        self.after: dict[str, dict[str, bool]] = {}   # for each token, what may stand before it
        self.pairs = 0
        self.path = ""
        # For each prefix of the path: its last token with id and length, and where the longest head it ends in starts.
        self.last, self.numbers, self.lengths, self.starts = [""], [b""], [0], [0]

    def merge(self, symbols: list[str]) -> list[str]:
        """Plain byte-pair merging: the earliest merge first, from the left."""
        symbols = list(symbols)
        ranks = [self.rank.get(pair, NEVER) for pair in pairwise(symbols)]
        while ranks and (least := min(ranks)) < NEVER:
            at = ranks.index(least)
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
            del ranks[at]
            for n in range(max(0, at - 1), min(at + 1, len(ranks))):
                ranks[n] = self.rank.get((symbols[n], symbols[n + 1]), NEVER)
        return symbols

    def _symbols(self, token: str) -> list[str]:
        if token.endswith(self.end):
            body = token[:-len(self.end)]
            return [*body[:-1], body[-1] + self.end]
        return list(token)

    def _may_follow(self, before: str, token: str) -> bool:
        """Whether merging both tokens' symbols together gives just these two tokens."""
        if self.pairs > KEPT_PAIRS:
            self.pairs = 0
            for known in self.after.values():
                known.clear()
        self.pairs += 1
        both = self._symbols(before) + self._symbols(token) if before else self._symbols(token)
        answer = self.after[token][before] = self.merge(both) == ([before, token] if before else [token])
        return answer

    def _endings(self, head: str) -> tuple:
        """The tokens that ``head`` ends in, longest first: token, length, id and what may stand before it."""
        tokens = [head[n:] for n in range(len(head.removesuffix(self.end))) if head[n:] in self.vocab]
        self.heads[head] = found = tuple((t, len(t.removesuffix(self.end)), self.vocab[t].to_bytes(4, "little"),
                                          self.after.setdefault(t, {})) for t in tokens)
        return found

    def encode(self, word: str) -> bytes:
        """The token ids of one word; calls in sorted order share the nodes of common prefixes."""
        heads, size = self.heads, len(word)
        last, numbers, lengths, starts = self.last, self.numbers, self.lengths, self.starts
        if size >= len(last):
            for column in (last, numbers, lengths, starts):
                column.extend([None] * size)
        path, marked, shared = word[:-1], word + self.end, 0
        for ours, theirs in zip(path, self.path):
            if ours != theirs:
                break
            shared += 1
        start, self.path = starts[shared], path
        for stop in range(shared + 1, size + 1):
            head = marked[start:stop] if stop < size else marked[start:]
            while head not in heads:
                start += 1
                head = head[1:]
            for token, length, number, after in heads[head] or self._endings(head):
                before = last[stop - length]
                if after[before] if before in after else self._may_follow(before, token):
                    last[stop], numbers[stop], lengths[stop], starts[stop] = token, number, length, start
                    break
            else:
                self.path = ""
                raise ValueError(f"the vocabulary cannot encode {word!r}")
        tokens = []
        while size:
            tokens.append(numbers[size])
            size -= lengths[size]
        return b"".join(reversed(tokens))


class TextEncoder:
    """Whole texts to token ids and back, equal to the tokenizer file's own behaviour."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        self.vocab = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.trie = TrieEncoder(self.vocab, merges, model["end_of_word_suffix"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        numbers = self.vocab | self.special
        self.tokens = np.full(max(numbers.values()) + 1, None, object)
        self.tokens[list(numbers.values())] = list(numbers)
        # Only the normaliser is used, so the library need not hold the vocabulary once more.
        bare = spec | {"added_tokens": [], "post_processor": None, "model": model | {"vocab": {}, "merges": [], "unk_token": None}}
        self.normalise = Tokenizer.from_str(json.dumps(bare)).normalizer.normalize_str
        self.piece = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = {b: c for b, c in byte_letters().items()}
        self.ids: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _spell(self, piece: str) -> str:
        return piece.encode("utf-8").decode("latin-1").translate(self.letters)

    def _learn(self, words: set[str]) -> None:
        """Encode the words not met before in one traversal of their trie."""
        if len(self.ids) > KEPT_WORDS // 2:  # words met again before the next time stay
            self.older, self.ids = self.ids, {}
        self.ids |= {w: self.older[w] for w in words.difference(self.ids).intersection(self.older)}
        for token, number in self.special.items():  # told from ordinary words by the blank behind
            self.ids[token + " "] = number.to_bytes(4, "little")
        new = words.difference(self.ids)
        # Words with signs or digits are put together from their pieces.
        mixed = {w: PLAIN_PIECE.findall(w) for w in new if not w.isalpha() and PLAIN.match(w)}
        single = new.difference(mixed).union(*mixed.values()).difference(self.ids)
        for spelled, word in sorted((w if w.isascii() and w.isprintable() else self._spell(w), w) for w in single):
            self.ids[word] = self.trie.encode(spelled)
        for word, pieces in mixed.items():
            self.ids[word] = b"".join(map(self.ids.__getitem__, pieces))

    def _words(self, text: str) -> list[str]:
        """The normalised text cut at blanks, or into words, numbers and signs; special tokens stay whole."""
        if self.split_special is None or self.split_special.search(text) is None:
            # Composition changes nothing in plain text, and capital sigma is not in it.
            return text.lower().split() if PLAIN.match(text) else self.piece.findall(self.normalise(text))
        return [w for part in self.split_special.split(text)
                for w in ([part + " "] if part in self.special else self._words(part))]

    def encode_all(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """(token ids as little-endian 32-bit integers, decoded text) of each whole text."""
        start = 0
        while start < len(texts):
            stop, size = start, 0
            while stop < len(texts) and (stop == start or size + len(texts[stop]) <= BATCH_CHARS):
                size += len(texts[stop])
                stop += 1
            cut = [self._words(t) for t in texts[start:stop]]
            self._learn(set().union(*cut))
            for own in cut:
                ids = b"".join(map(self.ids.__getitem__, own))
                yield ids, self.decode(np.frombuffer(ids, "<u4"))
            start = stop

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own strings joined by spaces, as a file without a decoder defines it."""
        return " ".join(self.tokens[ids].tolist())


def text_encoder(tokenizer_json: str) -> TextEncoder:
    """The encoder of a tokenizer file, kept with all it has learnt while a Python worker encodes."""
    return kept(TextEncoder, tokenizer_json)


def _map_encoded(documents: DataFrame, tokenizer_file: str, schema: str, describe) -> DataFrame:
    """Columns that ``describe`` makes of each text's (ids, decoded text), beside doc_id."""
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = documents.sparkSession.sparkContext.broadcast(f.read())
    names = [c.split()[0] for c in schema.split(", ")]

    def work(batch: pa.RecordBatch) -> dict:
        rows = [describe(*encoded) for encoded in text_encoder(spec.value).encode_all(texts_of(batch))]
        return {"doc_id": batch.column("doc_id")} | {c: [r[n] for r in rows] for n, c in enumerate(names[1:])}

    return map_texts(documents, ["doc_id", "text"], schema, lambda: work, keeps=True)


def encoded_digests(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids and of its decoded text.

    Ids are hashed as little-endian unsigned 32-bit integers, the decoded text
    as UTF-8. Null counts as empty, which has no tokens. Other columns are
    ignored; repeated rows give repeated results.
    """
    return _map_encoded(documents, tokenizer_file, ENCODED, lambda ids, decoded: (
        len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode("utf-8")).hexdigest()))


def encoded_ids(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, token_ids) of each whole document, ready to be packed into training sequences."""
    return _map_encoded(documents, tokenizer_file, "doc_id long, token_ids array<int>",
                        lambda ids, decoded: (np.frombuffer(ids, "<i4"),))
