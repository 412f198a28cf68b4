"""SentencePiece BPE encoding by a table of last tokens, and decoding.

The BPE encoding of a prefix ends in exactly one token, and a token can follow
another only if encoding the two together leaves both as they are. So the last
token of every prefix follows from shorter prefixes: of the vocabulary entries
that end there (found by an automaton), it is the one compatible with the last
token before it. Read backwards from the end of the text, the table gives the
ids. Nothing is merged along the way, and the work is linear in the text.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from loadwright.llm.words import ids_of_lists, runs_of_texts

SPACE = "▁"
NEVER = float("-inf")
#: Entries kept in the tables of encoded words and of compatible pairs, which drop entries when full.
#: Together they take up to some 400 MB in each worker.
KEPT_WORDS, KEPT_PAIRS = 1_000_000, 2_000_000
#: Independent parts of a text: no vocabulary entry holds a space mark after another character or a line break.
PART = re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")
#: A character that no text should hold; texts that do are encoded one by one.
CUT = "\uffff"
#: Texts encoded at once, in bytes.
BATCH_BYTES = 1 << 23
#: Runs of spaces from this length on are left to the library: many merges score the same there, and their order counts.
LONG_RUN = 64


class PartTable(dict):
    """Encoded parts of texts, each made on first use; those in use outlive the rest when the table is full."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode, self.older = encode, {}

    def __missing__(self, part: str) -> bytes:
        if len(self) >= KEPT_WORDS // 2:
            self.older = dict(self)
            self.clear()
        value = self.older.get(part) or self.encode(part)
        if len(part) < 64:
            self[part] = value
        return value


class PieceModel:
    """Encoder and decoder for a SentencePiece BPE model with byte fallback and unchanged input text."""

    def __init__(self, model: bytes):
        self.library = source = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(source.get_piece_size())
        self.pieces = [source.id_to_piece(i) for i in ids]
        self.score = {p: source.get_score(i) for i, p in enumerate(self.pieces) if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i) or source.is_unused(i))}
        self.ids = {p: i for i, p in enumerate(self.pieces) if p in self.score}
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.score):
            raise ValueError("a piece joins two words: texts can't be encoded word by word")
        self.bytes = {i: int(self.pieces[i][3:5], 16) for i in ids if source.is_byte(i)}
        self.byte_ids = {b: i for i, b in self.bytes.items()}
        self.unknown = source.unk_id()
        self.controls = [i for i in ids if source.is_control(i)]
        self.plain = [bytes([self.bytes[i]]) if i in self.bytes else p.replace(SPACE, " ").encode() if p in self.ids else b"" for i, p in enumerate(self.pieces)]
        self.plain[self.unknown] = " ⁇ ".encode()
        self.ends = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.ends.add_word(piece, (len(piece), i))
        self.ends.make_automaton()
        self.joined = {pair for piece in self.score for pair in zip(piece, piece[1:])}
        self.words = PartTable(self.encode_word)
        self.pairs: dict[int, bool] = {}
        self.steps: dict[str, list[tuple[str, str, float]]] = {}

    def merges(self, text: str) -> Iterator[tuple[list[str], float]]:
        """The parts of a short text before each merge of the best-scored neighbours, leftmost first, and that merge's score.

        The last parts are the pieces of the text. All items share one list.
        """
        parts, score = list(text), self.score.get
        scores = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while (best := max(scores, default=NEVER)) > NEVER:
            yield parts, best
            i = scores.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del scores[i]
            if i:
                scores[i - 1] = score(parts[i - 1] + parts[i], NEVER)
            if i < len(scores):
                scores[i] = score(parts[i] + parts[i + 1], NEVER)
        yield parts, NEVER

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text."""
        for parts, _ in self.merges(text):
            pass
        return parts

    def ends_while_merging(self, piece: str) -> list[tuple[str, str, float]]:
        """First part, last part and the next merge's score after each merge that leads to ``piece``."""
        if (known := self.steps.get(piece)) is None:
            known = self.steps[piece] = [(parts[0], parts[-1], best) for parts, best in self.merges(piece)]
        return known

    def compatible(self, left: int, right: int) -> bool:
        """Whether ``right`` can follow ``left`` in an encoding: no merge across the border comes before those within."""
        pair = left * len(self.pieces) + right
        if (known := self.pairs.get(pair)) is None:
            if len(self.pairs) >= KEPT_PAIRS:
                self.pairs.clear()
            before, after, score = iter(self.ends_while_merging(self.pieces[left])), iter(self.ends_while_merging(self.pieces[right])), self.score.get
            (_, a, best_before), (b, _, best_after) = next(before), next(after)
            while (across := score(a + b, NEVER)) <= best_before or across < best_after:
                if best_before == best_after == NEVER:
                    break
                if best_before >= best_after:
                    _, a, best_before = next(before)
                else:
                    b, _, best_after = next(after)
            known = self.pairs[pair] = across == NEVER
        return known

    def _character(self, character: str) -> list[int]:
        found = [self.byte_ids.get(b, self.unknown) for b in character.encode("utf-8", "surrogatepass")]
        return found if self.unknown not in found else [self.unknown]

    def encode_part(self, part: str) -> list[int]:
        """Ids of one independent part."""
        if part.startswith(SPACE * LONG_RUN):
            return self.library.encode(part[1:])
        if part.startswith(SPACE * 2):  # runs of spaces have equal scores, so their merges depend on the order
            return [i for p in self.merged(part) for i in ([self.ids[p]] if p in self.ids else self._character(p))]
        last = [-1] * (len(part) + 1)  # -1: the prefix ends in a character that the vocabulary lacks
        known, size = self.pairs.get, len(self.pieces)
        for end, (length, piece) in self.ends.iter(part):
            if last[end + 1] < 0:
                before = last[end + 1 - length]
                if before < 0 or ((fits := known(before * size + piece)) is None and self.compatible(before, piece)) or fits:
                    last[end + 1] = piece
        found, end = [], len(part)
        while end:
            if last[end] < 0:
                found += reversed(self._character(part[end - 1]))
                end -= 1
            else:
                found.append(last[end])
                end -= len(self.pieces[last[end]])
        return found[::-1]

    def encode_word(self, word: str) -> bytes:
        """Ids of an independent part, which is cut further where no piece holds the two characters side by side."""
        cuts = [i for i, pair in enumerate(zip(word, word[1:]), 1) if pair not in self.joined]
        if cuts:
            return b"".join([self.words[word[a:b]] for a, b in zip([0, *cuts], [*cuts, len(word)])])
        return array("i", self.encode_part(word)).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text, as the library gives them without begin and end marks; none for NULL or an empty text."""
        parts = PART.findall(SPACE + text.replace(" ", SPACE)) if text else ()
        return np.frombuffer(b"".join(map(self.words.__getitem__, parts)), np.int32)

    def encode_all(self, texts: pa.StringArray) -> pa.ListArray:
        """The ids of every text, with each different part of the texts looked up once."""
        if pc.any(pc.match_substring(texts, CUT)).as_py():
            return pa.array([self.encode(text) for text in texts.to_pylist()], pa.list_(pa.int32()))
        marked = pc.replace_substring(texts.fill_null(""), " ", SPACE)
        marked = pc.if_else(pc.equal(marked, ""), "", pc.binary_join_element_wise(SPACE, marked, ""))
        return ids_of_lists(pc.split_pattern(pc.replace_substring_regex(marked, f"({PART.pattern})", rf"\1{CUT}"), CUT), lambda part: self.words[part] if part else b"")

    def decode(self, ids) -> str:
        """The text of a sequence of ids; a byte that isn't part of a character becomes U+FFFD."""
        ids = list(ids)
        if marks := [c for c in self.controls if c in ids]:  # they have no text, but part the bytes around them
            runs = [list(run) for mark, run in groupby(ids, marks.__contains__) if not mark]
            return "".join(self._run_text(run, at == 0) for at, run in enumerate(runs))
        return self._run_text(ids, True)

    def _run_text(self, ids: list[int], opens: bool) -> str:
        data = b"".join(map(self.plain.__getitem__, ids))
        if opens and ids and self.pieces[ids[0]].startswith(SPACE):
            data = data[1:]
        try:
            return data.decode()
        except UnicodeDecodeError:
            return re.sub(r"[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))


@lru_cache(maxsize=2)
def load_model(model: bytes) -> PieceModel:
    """One model per process; its tables are shared by all tasks that run there."""
    return PieceModel(model)


def piece_ids(spark: SparkSession, text: Column | str, model_file: str) -> Column:
    """Token ids of each text as an array; the driver reads the model file and ships it to the executors."""
    with open(model_file, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        tokens = load_model(model.value)
        found = [tokens.encode_all(texts.slice(start, end - start)) for start, end in runs_of_texts(texts, BATCH_BYTES)]
        return pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *found])

    return encode(text)


def piece_text(spark: SparkSession, ids: Column | str, model_file: str) -> Column:
    """The text of each array of token ids; NULL counts as no ids."""
    with open(model_file, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        tokens = load_model(model.value)
        return pa.array([tokens.decode(row.values.to_numpy(zero_copy_only=False).tolist() if row.is_valid else ()) for row in rows], pa.string())

    return decode(ids)
