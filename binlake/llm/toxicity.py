"""Toxicity by a weighted finite-state grammar over clauses.

Small transducers read the words of a clause side by side: one notes an insult or a threat and whether a negation stands
just before it, one a person it may be aimed at, one reported speech. Composed, they are a single machine that reads each
word once and names the kind of every clause that does harm. A kind's weight is the share of labelled documents with such a
clause that are toxic, pulled towards a prior. A document scores as its worst clause does.

Words such as "trash" or "clown" insult only in company: aimed at someone, or with another insult in the clause. Alone they
are slights, which count little each and add up over a document, whatever the labels say.

The lexicon holds common English insults and the stems that the labelled documents show to be insults.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from binlake.llm.common import map_texts, table
from binlake.llm.encoding import Remembered
from binlake.llm.labelled import held_out, training_texts

#: Labelled documents that stems and weights are learned from at most.
TRAINING_ROWS = 12_000
STEM_CHARS = range(4, 9)
#: A learned stem occurs in so many different toxic documents, and in so few others for each of them.
STEM_DOCUMENTS, STEM_EXCEPTIONS = 6, 0.02
#: Labelled documents that the prior of a clause's weight counts as.
PRIOR_DOCUMENTS = 5
TOXIC_SCORE = 0.5

#: Kinds of words. A word that ends its clause has END added.
OTHER, SLIGHT, INSULT, THREAT, TARGET, NEGATION, REPORT, END = 0, 1, 2, 3, 4, 5, 6, 8
HARMFUL = (SLIGHT, INSULT, THREAT)
#: What a clause with a single slight adds to a document.
SLIGHT_WEIGHT = 0.3

LEXICON = {
    INSULT: "idiot idiots moron morons imbecile scum bastard bitch asshole",
    SLIGHT: "stupid dumb loser losers trash pathetic worthless disgusting clown jerk",
    THREAT: "kill murder strangle shoot stab hurt destroy töten umbringen tuer matar",
    TARGET: "you you're he she they him her them this du dich ihr sie tu vous toi il elle usted ustedes",
    NEGATION: "not no never isn't aren't don't nicht kein keine nie pas jamais nunca",
    REPORT: "said says called wrote quoted according sagte nannte disait dijo",
}
PUNCTUATION = ".,;:!?()[]{}\"“”„«»'…"


@dataclass(frozen=True)
class Transducer:
    """Reads word kinds; ``step`` gives the next state, ``states[0]`` is where a clause starts."""

    states: tuple
    step: Callable[[object, int], object]




def _harm_step(state: tuple, word: int) -> tuple:
    harm, negated, reach = state
    if word == NEGATION:
        return harm, negated, 2
    if word not in HARMFUL:
        return harm, negated, max(0, reach - 1)
    if reach:
        return harm, max(negated, word), 0  # a negation holds for one harmful word
    return (INSULT if harm == word == SLIGHT else max(harm, word)), negated, 0


#: The worst harm of a clause so far, the worst that was negated, and the words for which a negation still holds. A threat
#: outweighs an insult, and two slights are one.
HARM = Transducer(((OTHER, OTHER, 0), *(s for s in product((OTHER, *HARMFUL), (OTHER, *HARMFUL), range(3)) if any(s))), _harm_step)
AIMED = Transducer((False, True), lambda state, word: state or word == TARGET)
REPORTED = Transducer((False, True), lambda state, word: state or word == REPORT)


class ClauseMachine:
    """The composition of transducers that read the same words, as one table of transitions."""

    def __init__(self, *parts: Transducer):
        self.states = list(product(*(p.states for p in parts)))
        number = {s: i for i, s in enumerate(self.states)}
        self.start = number[tuple(p.states[0] for p in parts)]
        self.next = [
            [number[tuple(p.step(own, word) for p, own in zip(parts, state, strict=True))] for word in range(END)]
            for state in self.states
        ]

    def clauses(self, words: bytes) -> Iterator[tuple]:
        """The final state of every clause of a text given as word kinds."""
        state = self.start
        for word in words:
            state = self.next[state][word & 7]
            if word & END:
                yield self.states[state]
                state = self.start
        yield self.states[state]


def clause_kinds(machine: ClauseMachine, words: bytes) -> Counter[str]:
    """How many clauses of each kind that does harm a text has, for example ``insult, aimed``."""
    found: Counter[str] = Counter()
    for (harm, negated, _), aimed, reported in machine.clauses(words):
        worst = harm or negated
        if worst == SLIGHT and not (harm and aimed):
            found["slight"] += bool(harm)  # a negated slight is none
        elif worst:
            found[", ".join(["threat" if worst == THREAT else "insult", *["aimed"] * aimed, *["negated"] * (not harm), *["reported"] * reported])] += 1
    return +found


def prior(kind: str) -> float:
    """Weight of a clause before any document was seen."""
    return (0.9 if "aimed" in kind else 0.6 if "insult" in kind else 0.2) * (0.3 if "negated" in kind else 1) * (0.4 if "reported" in kind else 1)


def kind_table(stems: frozenset[str]) -> Remembered:
    """The kind of each written word, by the lexicon and the learned stems."""
    lexicon = {w: kind for kind, some in LEXICON.items() for w in some.split()}
    everyday = tuple(LEXICON[SLIGHT].split())

    def kind(written: str) -> int:
        word = written.strip(PUNCTUATION)
        found = lexicon.get(word, OTHER)
        if not found and any(word[:n] in stems for n in STEM_CHARS):
            found = SLIGHT if word.startswith(everyday) else INSULT
        return found | (END if written[-1] in ".!?;:" else 0)

    return Remembered(kind)


def read_words(kinds: Remembered, text: bytes) -> bytes:
    return bytes(map(kinds.__getitem__, text.decode().lower().split()))


@dataclass(frozen=True)
class Grammar:
    """Learned stems of insults and the weight of each kind of clause."""

    stems: frozenset[str]
    weights: dict[str, float]

    def scorer(self) -> Callable[[bytes], float]:
        kinds, machine = kind_table(self.stems), ClauseMachine(HARM, AIMED, REPORTED)
        harmful = [bytes([k | e]) for k in HARMFUL for e in (0, END)]

        def score(text: bytes) -> float:
            words = read_words(kinds, text)
            if not any(h in words for h in harmful):
                return 0.0
            found = clause_kinds(machine, words)
            slights = 1 - (1 - SLIGHT_WEIGHT) ** found.pop("slight", 0)
            return max([slights, *(self.weights.get(k, prior(k)) for k in found)])

        return score


def insult_stems(sample: list[tuple[int, str]]) -> frozenset[str]:
    """Beginnings of words that occur in toxic documents and hardly elsewhere. ``sample``: label and distinct words.

    Copies of one toxic document would make all its words look like insults, so documents count once for each
    alphabetically last word: near copies mostly share it, and different documents mostly don't.
    """
    stems = lambda words: {w[:n] for w in words.split() for n in STEM_CHARS if len(w) >= n}
    toxic = [words for label, words in sample if label and words]
    common = {s for s, n in Counter(s for words in toxic for s in stems(words)).items() if n >= STEM_DOCUMENTS}
    witnesses = defaultdict(set)
    for words in toxic:
        last = max(words.split(), key=lambda w: w[::-1])
        for stem in stems(words) & common:
            witnesses[stem].add(last)
    likely = {s: len(docs) for s, docs in witnesses.items() if len(docs) >= STEM_DOCUMENTS}
    elsewhere = Counter(s for label, words in sample if not label for s in stems(words) & likely.keys())
    return frozenset(s for s, n in likely.items() if elsewhere[s] <= STEM_EXCEPTIONS * n)


def learn_grammar(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Grammar:
    """Learn stems from the distinct words of a bounded sample of labelled documents, then the weights of clauses."""
    sample = training_texts(docs, labels, "toxic", rows)

    def distinct(text: bytes) -> str:
        return " ".join(sorted({w.strip(PUNCTUATION) for w in text.decode().lower().split()} - {""}))

    found = map_texts(sample, ["label"], "text", "words string", lambda: lambda texts: ([(distinct(t),)] for t in texts)).toPandas()
    stems = insult_stems(list(zip(found["label"], found["words"], strict=True)))

    def kinds_of() -> Callable[[Iterable[bytes]], Iterator[list[tuple]]]:
        kinds, machine = kind_table(stems), ClauseMachine(HARM, AIMED, REPORTED)
        return lambda texts: ([(k,) for k in clause_kinds(machine, read_words(kinds, t)) if k != "slight"] for t in texts)

    seen = map_texts(sample, ["label"], "text", "kind string", kinds_of)
    weights = {
        r["kind"]: (r["toxic"] + PRIOR_DOCUMENTS * prior(r["kind"])) / (r["n"] + PRIOR_DOCUMENTS)
        for r in seen.groupBy("kind").agg(F.sum("label").alias("toxic"), F.count("*").alias("n")).collect()  # a row for each kind
    }
    return Grammar(stems, weights)


def toxicity(docs: DataFrame, keep: list[str], grammar: Grammar, text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row and its ``toxicity`` from 0 (no harmful clause; null and empty texts) to 1.

    Repeated rows and rows without an id are scored like any other, and an empty table gives none. Columns that are not in
    ``keep`` are ignored, whatever their names.
    """

    def make() -> Callable[[Iterable[bytes]], Iterator[list[tuple]]]:
        score = grammar.scorer()
        return lambda texts: ([(score(t),)] for t in texts)

    return map_texts(docs, keep, text, "toxicity double", make)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a grammar that never saw the labels of the held-out fifth."""
    docs = table(spark, folder, "documents")
    grammar = learn_grammar(docs, table(spark, folder, "labels"))
    return toxicity(docs, ["doc_id"], grammar).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )
