"""Toxicity of texts whose insults are disguised by digits, symbols, spacing or repeated letters.

Each disguised span becomes a lattice: a sign may stand for itself or for a letter that it looks
like, a repeated letter may be dropped, and a separator may join or part what it stands between. A
Viterbi search picks the reading that a character trigram model finds likeliest, and the restored
words are then looked up in a lexicon of toxic words and word beginnings learnt from labelled texts.
Pieces between blanks are read as one span wherever they can spell a lexicon entry together.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.functions import arrow_udf

from wardline.llm.common import saved

#: Letters that a sign can stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l", "¡": "i",
}
SEPARATORS = frozenset(" \t\n\r._-*~'`,;:/\\")
#: Cost of reading a sign as a letter, of dropping a repeated letter, of parting words at a separator,
#: and of dropping any other sign.
LOOKALIKE_COST, REPEAT_COST, PART_COST, DROP_COST = 0.5, 0.5, 4.0, 7.0

#: Evidence in nats that a lexicon entry needs, enough for none in ten million to pass by chance.
EVIDENCE = 18.0
PREFIXES = (4, 5)
#: Commonest characters that the character model tells apart; it takes all others for one.
LETTERS = 120
CACHED_WORDS = 200_000
#: Characters whose triples are counted at once, and uses of words that a task gathers before it passes them on.
SPELLED_SIGNS, LISTED_USES = 1_000_000, 4_000_000
#: Labels that are sent to all tasks at once.
SENT_LABELS = 1_000_000

_EDGES = "\"#%&*.,;:?)]}[{<>^=~_-/\\'`"
#: Signs around a span that may be marks rather than letters.
_OUTER = _EDGES + "(!|¡¿“”„‘’«»…"
_PLAIN = re.compile(r"[^\W\d_]+")
_NOTHING = frozenset()
_REPEATED = re.compile(r"(.)\1+")
#: Single signs parted by one separator each, as in "b a d".
_SPACED = re.compile(r"(?<!\S)\S(?:[ ._*-]\S){2,}(?!\S)")


class CharacterModel:
    """Log probability of a character after the two before it; a blank stands at both ends of a word."""

    def __init__(self, triples: Counter):
        """``triples`` counts each three characters in a row, words having two blanks before and one behind."""
        letters = Counter()
        for triple, times in triples.items():
            letters[triple[2]] += times
        self.id = {c: k for k, (c, _) in enumerate(letters.most_common(LETTERS), 1)}
        size = len(self.id) + 1
        counts = np.zeros((size, size, size))
        for triple, times in triples.items():
            counts[tuple(self.id.get(c, 0) for c in triple)] += times
        single = (counts.sum((0, 1)) + 0.5) / (counts.sum() + 0.5 * size)
        double = (counts.sum(0) + 4 * single) / (counts.sum((0, 2))[:, None] + 4)
        self.log = np.log((counts + 4 * double) / (counts.sum(2)[:, :, None] + 4)).astype(np.float32)

    def restore(self, span: str) -> str:
        """The likeliest plain reading of ``span``, by a Viterbi search over the last two characters."""
        get, log = self.id.get, self.log
        blank = get(" ", 0)
        best = {(blank, blank): (0.0, None)}
        before = ""
        for sign in span:
            options = [("", DROP_COST)]
            if sign in SEPARATORS:
                options = [("", 0.0), (" ", PART_COST)]
            elif sign.isalpha():
                options = [(sign, 0.0)] + ([("", REPEAT_COST)] if sign == before else [])
            options += [(letter, LOOKALIKE_COST) for letter in LOOKALIKES.get(sign, "")]
            after: dict = {}
            for (a, b), (cost, path) in best.items():
                for letter, extra in options:
                    if not letter:
                        state, total, way = (a, b), cost + extra, path
                    elif letter == " " and b == blank:
                        continue
                    else:
                        c = get(letter, 0)
                        total, way = cost + extra - float(log[a, b, c]), (letter, path)
                        state = (blank, blank) if letter == " " else (b, c)
                    if state not in after or total < after[state][0]:
                        after[state] = (total, way)
            best, before = after, sign
        _, path = min((cost - float(log[a, b, blank]) * (b != blank), k) for k, ((a, b), (cost, _)) in enumerate(best.items()))
        path = list(best.values())[path][1]
        letters = []
        while path:
            letter, path = path
            letters.append(letter)
        return "".join(reversed(letters))


class Restorer(dict):
    """Plain words of a written word, worked out once for each different word.

    Doubled letters count as one, since a disguise may double them or not.
    """

    def __init__(self, model: CharacterModel):
        super().__init__()
        self.model = model

    def restored(self, word: str) -> str:
        core = word.rstrip(_EDGES + "!").lstrip(_EDGES)
        return _REPEATED.sub(r"\1", core if core.isalpha() or _PLAIN.fullmatch(core) else self.model.restore(core))

    def __missing__(self, word: str) -> str:
        found = self.restored(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found
        return found

    def words(self, text: str | None) -> list[str]:
        """All words of a whole text, disguised ones restored."""
        text = (text or "").lower()
        return " ".join(map(self.__getitem__, text.split() + _SPACED.findall(text))).split()


class Lexicon(dict):
    """Chance that a text with the written word is toxic, worked out once for each different word."""

    def __init__(self, restorer: Restorer, entries: dict[str, float], base: float):
        super().__init__()
        self.restorer, self.entries, self.base = restorer, entries, base
        self.stems = {end[:n] for end in (entry.rstrip("*") for entry in entries) for n in range(1, len(end) + 1)}
        self.steps: dict[tuple[str, str], frozenset[str]] = {}
        self.begun: dict[str, frozenset[str]] = {}

    def _keep(self, word: str, parts: list[str]) -> float:
        """Note the highest chance among the restored ``parts`` of a written word."""
        chance, base = self.entries.get, self.base
        found = max([chance(part, base) for part in parts] + [chance(part[:n] + "*", base) for part in parts for n in PREFIXES], default=base)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = found
        return found

    def __missing__(self, word: str) -> float:
        return self._keep(word, self.restorer.restored(word).split())

    def _onwards(self, stem: str, piece: str) -> frozenset[str]:
        """Beginnings of entries that ``stem`` and any reading of the whole ``piece`` spell."""
        reached = {stem}
        for sign in piece:
            letters = sign + LOOKALIKES.get(sign, "")
            reached = {after for before in reached for after in (
                *(before + letter for letter in letters if before + letter in self.stems),
                *([before] if not sign.isalnum() or before and before[-1] in letters else []))}
            if not reached:
                break
        if len(self.steps) >= CACHED_WORDS:
            self.steps.clear()
        found = self.steps[stem, piece] = frozenset(reached - {""})
        return found

    def _begins(self, piece: str) -> frozenset[str]:
        """Beginnings of entries that the whole ``piece`` can spell."""
        if len(self.begun) >= CACHED_WORDS:
            self.begun.clear()
        core = piece.strip(_EDGES)
        if core.isalpha():  # spells only itself, and entries have no doubled letters
            plain = _REPEATED.sub(r"\1", core)
            self._keep(piece, [plain])
            found = frozenset((plain,)) if plain in self.stems else _NOTHING
        else:
            found = self._onwards("", piece)
        self.begun[piece] = found
        return found

    def spaced(self, pieces: list[str]) -> list[str]:
        """Spans of several ``pieces`` that can spell an entry, with and without brackets and marks at the ends.

        A word may be cut into any pieces. The beginning of one must be spelled in single letters, as
        ordinary words next to each other often make one by chance.
        """
        spans, active, steps = [], {}, self.steps
        begun = [self._begins(piece) if begins is None else begins for piece, begins in zip(pieces, map(self.begun.get, pieces))]
        if not any(begun):
            return spans
        for k, begins in enumerate(begun):
            if not begins and not active:
                continue
            piece, after = pieces[k], {}
            for stem, start in active.items():
                found = steps.get((stem, piece))
                for longer in self._onwards(stem, piece) if found is None else found:
                    if longer != stem and (longer in self.entries or f"{longer}*" in self.entries and all(
                            len(part.strip(_OUTER)) < 2 for part in pieces[start: k + 1])):
                        span = " ".join(pieces[start: k + 1])
                        spans += [span, span.strip(_OUTER)]
                    after[longer] = max(start, after.get(longer, 0))
            for stem in begins:
                after[stem] = k
            active = after
        return spans

    def score(self, text: str | None) -> float:
        """The highest chance among the words of a whole text."""
        pieces = (text or "").lower().split()
        return max(map(self.__getitem__, {*pieces, *self.spaced(pieces)}), default=self.base)


class Numbers(dict):
    """Numbers of different words, in the order in which they are first asked for."""

    def __missing__(self, word: str) -> int:
        self[word] = found = len(self)
        return found


def letter_triples(texts: DataFrame) -> Counter:
    """How often each three characters follow each other in the plain words of the column ``text``."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, letter = np.zeros(sys.maxunicode + 1, bool), np.zeros(sys.maxunicode + 1, bool)
        triples, lines, size = Counter(), [], 0

        def spell() -> None:
            signs = np.frombuffer("\n".join(["", *lines, ""]).lower().encode("utf-32-le", "surrogatepass"), np.uint32)
            new = np.unique(signs[~known[signs]])
            known[new], letter[new] = True, [bool(_PLAIN.fullmatch(chr(c))) for c in new]
            plain = letter[signs]
            # each word with one blank behind it; a second one before it is added below
            signs = np.where(plain, signs, ord(" "))[plain | np.roll(plain, 1)].astype(np.int64)
            ends = signs == ord(" ")
            first, second = np.roll(signs, 2), np.roll(signs, 1)
            first[np.roll(ends, 1)] = ord(" ")
            if len(signs):
                second[0] = first[0] = ord(" ")
                first[1] = ord(" ")
            for key, times in zip(*map(np.ndarray.tolist, np.unique(first << 42 | second << 21 | signs, return_counts=True))):
                triples[key] += times

        for batch in batches:
            for text in batch["text"].to_pylist():
                lines.append(text or "")
                size += len(lines[-1])
                if size > SPELLED_SIGNS:
                    spell()
                    lines, size = [], 0
        spell()
        names = ["".join(chr(key >> shift & 0x1FFFFF) for shift in (42, 21, 0)) for key in triples]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(triples.values(), pa.int64())], ["triple", "times"])

    found = saved(texts.select("text").mapInArrow(counted, "triple string, times long"), "spellings")
    letters = found.groupBy(F.substring("triple", 3, 1).alias("letter")).agg(F.sum("times").alias("times")).where("letter <> ' '")
    known = "".join(r["letter"] for r in letters.orderBy(F.desc("times"), "letter").limit(LETTERS - 1).collect())
    # any other letter counts as the same one, so that the triples stay few in any script
    triple = F.regexp_replace("triple", f"[^ {known}]", "\ufffd").alias("triple")
    return Counter({r["triple"]: r["times"] for r in found.groupBy(triple).agg(F.sum("times").alias("times")).collect()})


def word_uses(labelled: DataFrame, restorer: Broadcast[Restorer]) -> DataFrame:
    """Restored words of (text, toxic) with the array ``uses``: a hash of each different word before it.

    The lowest bit of a hash tells whether the text is toxic. Each task lists a word once with all its
    uses, which takes far less room than a row for each use; other tasks may list the same uses.
    """
    def used(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def listed() -> pa.RecordBatch:
            keys = np.unique(np.concatenate(pairs))
            names = list(number)
            hashes = np.fromiter((int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little") for name in names), np.uint64, len(names))
            word, uses = keys >> 32, hashes[keys >> 1 & 0x7FFFFFFF].view(np.int64) & -2 | keys & 1
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            return pa.RecordBatch.from_arrays([
                pa.array([names[k] for k in word[starts].tolist()], pa.string()),
                pa.ListArray.from_arrays(pa.array(np.append(starts, len(uses)), pa.int32()), pa.array(uses)),
            ], ["word", "uses"])

        number, pairs, size = Numbers({"": 0}), [], 0
        for batch in batches:
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                words = restorer.value.words(text)
                after = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
                pairs.append(after << 32 | np.append(0, after)[:-1] << 1 | int(toxic))
                size += len(words)
                if size > LISTED_USES:
                    yield listed()
                    number, pairs, size = Numbers({"": 0}), [], 0
        if pairs:
            yield listed()

    return labelled.select("text", "toxic").mapInArrow(used, "word string, uses array<long>")


def fit(labelled: DataFrame, written: DataFrame | None = None) -> Lexicon:
    """A lexicon from all rows of (text, toxic), toxic being 0 or 1.

    An entry is a word, or the beginning of one followed by ``*``. A word counts once for each word
    that stands before it, so that copies of one text don't count again. A beginning counts once for
    each word that has it, so that it needs more than one common word. Rows without a text or label
    teach nothing; without any toxic row, every text scores near 0. Spelling is learnt from the texts
    of ``written``, labelled or not, and otherwise from ``labelled``.
    """
    spark = labelled.sparkSession
    labelled = labelled.where("text IS NOT NULL AND toxic IS NOT NULL")
    counts = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    base = (counts.get(1, 0) + 0.01) / (counts.get(1, 0) + counts.get(0, 0) + 1)
    model = CharacterModel(letter_triples(labelled if written is None else written))
    shared = spark.sparkContext.broadcast(Restorer(model))

    toxic = F.col("use").bitwiseAND(1)
    words = word_uses(labelled, shared).repartition("word").select("word", F.explode("uses").alias("use")).distinct().groupBy("word").agg(*[
        f(c).alias(f"{name}_{label}") for label, c in (("toxic", toxic), ("clean", 1 - toxic)) for name, f in (("uses", F.sum), ("any", F.max))])
    entries = F.array(F.struct(F.col("word").alias("entry"), F.col("uses_toxic").alias("toxic"), F.col("uses_clean").alias("clean")), *[
        F.struct(F.concat(F.substring("word", 1, n), F.lit("*")).alias("entry"), F.col("any_toxic").cast("long").alias("toxic"),
                 F.col("any_clean").cast("long").alias("clean")) for n in PREFIXES])
    uses = saved(words.select(F.explode(entries).alias("use")).select("use.*").groupBy("entry").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")), "uses")
    total = uses.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    if not total["toxic"] or not total["clean"]:
        return Lexicon(shared.value, {}, base)
    share = total["toxic"] / (total["toxic"] + total["clean"])
    many = F.col("toxic") + F.col("clean")
    rate = F.col("toxic") / many
    surprise = F.col("toxic") * F.log(rate / share) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log((1 - rate) / (1 - share))).otherwise(0.0)
    chance = (F.col("toxic") + base) / (many + 1)
    found = uses.where((rate > share) & (surprise > EVIDENCE)).select("entry", chance.alias("chance")).where("chance >= 0.5")
    return Lexicon(Restorer(model), {r["entry"]: r["chance"] for r in found.collect()}, base)


def toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> Column:
    """Column with the toxicity of the whole ``text``, from 0 to 1; null and empty texts get the base rate."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py()) for t in texts], pa.float64())

    return of(docs[text])


def labelled_texts(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of the ``texts`` (doc_id, text) that have ``labels`` (doc_id, toxic).

    Labels are sent to where the texts are, as texts take far more room to move. Where they are too many
    to be sent at once, each part of them by the hash of the id goes to the texts of the same part.
    """
    parts = labels.count() // SENT_LABELS + 1
    part = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(parts))
    return reduce(DataFrame.union, [
        texts.where(part == k).join(F.broadcast(labels.where(part == k)), "doc_id").select("text", "toxic") for k in range(parts)])


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled four fifths that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "toxic")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    known = docs.where(~held_out).select("doc_id", "text")
    lexicon = fit(labelled_texts(known, labels), known.select("text"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(docs, lexicon).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
