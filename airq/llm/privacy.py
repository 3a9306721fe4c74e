"""Personal data and the terms that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  A term
near such an entity is then judged by what it reveals: the pointwise mutual
information of term and entity over the corpus, as a share of the entity's own
information content.  A share of 1 means that the term occurs only with that
entity, so leaving it in the text would identify the entity after all.

One context may put any word beside an entity, so it only suggests a term and
the others have to confirm it: each count is taken without one context.  A term
seen once beside an entity therefore shows nothing, and one that is seen in two
independent contexts and nowhere else shows all.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import accumulate

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airq.llm.tables import row_key, stored

KINDS = ["email", "ip", "card", "phone", "term"]
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile(r"[0-9]")
WORD = re.compile(r"[^\x20\x09-\x0D]+")
EDGES = ".,;:!?()[]{}\"'"

#: Words on either side of an entity that count as its context.
CONTEXT_WORDS = 8
#: Characters searched for those words.
CONTEXT_CHARS = 400
#: Shares of an entity's information from which a term is replaced by a placeholder, or removed.
GENERALISE_FROM, REMOVE_FROM = 0.85, 0.95


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def entity_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of each entity in order, as code points; kind is an index of KINDS."""
    found = []
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        local = len(before) - len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at) if local else None
        if domain:
            found.append((at - local, 0, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    for m in IP.finditer(text):
        if all(len(digits := part.lstrip("0")) <= 3 and int(digits or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12 and 12 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and _passes_luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(DIGITS.findall(m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def _contexts(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """The words around each entity, once for each entity, with the context they stand in as every other word of it."""
    out, seen, free = [], set(), _outside([(start, end) for start, _, end in spans])
    for start, kind, end in spans:
        left, right = max(0, start - CONTEXT_CHARS), min(len(text), end + CONTEXT_CHARS)
        words = [m.span() for m in WORD.finditer(text, left, right)]
        before, after = [s for s in words if s[1] <= start][-CONTEXT_WORDS:][::-1], [s for s in words if s[0] >= end][:CONTEXT_WORDS]
        even, odd = (" ".join(text[a:b] for a, b in [*before[i::2], (start, end), *after[i::2]]) for i in (0, 1))
        entity = _entity(text, start, kind, end)
        for a, b in before + after:
            term, a, b = _term(text, a, b)
            if term and (entity, a) not in seen and free(a, b):
                seen.add((entity, a))
                out.append({"entity": entity, "term": term, "even": even, "odd": odd})
    return out


def _outside(spans: list[tuple[int, int]]) -> Callable[[int, int], bool]:
    """A test whether a place overlaps none of the `spans`, which are in order of their starts."""
    starts, ends = [start for start, _ in spans], list(accumulate((end for _, end in spans), max))
    return lambda start, end: not ((before := bisect_left(starts, end)) and ends[before - 1] > start)


def _term(text: str, start: int, end: int) -> tuple[str, int, int]:
    """A word without punctuation at its edges, in lower case, and its place."""
    word = text[start:end]
    term = word.strip(EDGES)
    start += len(word) - len(word.lstrip(EDGES))
    return term.lower(), start, start + len(term)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of `docs`: `doc_id`, `row_key`, `entities` (start, kind, end) and `terms`, the disclosing terms
    (start, end, disclosure, action).

    Null and empty texts have neither.  Rows that repeat id and text get equal results.  Copies of a text or
    of a context, and contexts that differ in a single word, count once, so repeated documents are no evidence.
    A disclosing term is listed wherever it stands in a document that holds its entity.
    """
    texts = docs.select("doc_id", "text", row_key().alias("row_key"), F.xxhash64("text").alias("copy"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entities, contexts, mentioned, held = [], [], [], []
            for value in batch.column("text"):
                text = value.as_py() or ""
                spans = entity_spans(text)
                entities.append([{"start": s, "kind": KINDS[k], "end": e} for s, k, e in spans])
                contexts.append(_contexts(text, spans))
                mentioned.append(list({_entity(text, *span) for span in spans}))
                held.append(text if spans else None)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "row_key", "copy")), pa.array(entities, ENTITIES), pa.array(contexts, CONTEXTS), pa.array(mentioned, pa.list_(pa.string())), pa.array(held, pa.string())],
                ["doc_id", "row_key", "copy", "entities", "contexts", "mentioned", "held"],
            )

    found = stored(texts.mapInArrow(
        extract,
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, row_key bigint, copy bigint, entities array<struct<start:bigint,kind:string,end:bigint>>, "
        "contexts array<struct<entity:string,term:string,even:string,odd:string>>, mentioned array<string>, held string",
    ))
    disclosing = stored(disclosing_terms(texts, found.select("copy", F.inline("contexts")), found.select("copy").distinct().count()))
    holders = found.where("held is not null")
    mentions = holders.select("row_key", F.explode("mentioned").alias("entity"))
    places = holders.select("row_key", "entities", "held").mapInArrow(_places, "row_key bigint, term string, start bigint, end bigint")
    action = F.when(F.col("disclosure") >= REMOVE_FROM, "remove").otherwise("generalise")
    terms = (
        places.join(disclosing, "term").join(mentions.distinct(), ["row_key", "entity"])
        .groupBy("row_key", "start", "end").agg(F.max("disclosure").alias("disclosure"))
        .groupBy("row_key").agg(F.sort_array(F.collect_list(F.struct("start", "end", "disclosure", action.alias("action")))).alias("terms"))
    )
    return found.select("doc_id", "row_key", "entities").join(terms, "row_key", "left")


ENTITIES = pa.list_(pa.struct({"start": pa.int64(), "kind": pa.string(), "end": pa.int64()}))
CONTEXTS = pa.list_(pa.struct({"entity": pa.string(), "term": pa.string(), "even": pa.string(), "odd": pa.string()}))


def _entity(text: str, start: int, kind: int, end: int) -> str:
    return f"{KINDS[kind]}:{text[start:end]}"


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word of the texts outside their entities, as a term with its place."""
    for batch in batches:
        for key, entities, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            outside = _outside([(e["start"], e["end"]) for e in entities])
            terms = [_term(text, *m.span()) for m in WORD.finditer(text)]
            free = [(t, a, b) for t, a, b in terms if t and outside(a, b)]
            term, start, end = zip(*free, strict=True) if free else ((),) * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array([key] * len(free), pa.int64()), pa.array(term, pa.string()), pa.array(start, pa.int64()), pa.array(end, pa.int64())],
                ["row_key", "term", "start", "end"],
            )


def disclosing_terms(texts: DataFrame, near: DataFrame, n_texts: int) -> DataFrame:
    """(entity, term, disclosure) of the terms that give an entity away, from the words `near` entities.

    A term's occurrences are the contexts it shares with the entity and the
    different texts that hold it elsewhere.
    """
    contexts = F.least(F.countDistinct("even"), F.countDistinct("odd"))
    seen = near.groupBy("entity").agg(contexts.alias("n_entity")).where("n_entity > 1")
    pairs = near.groupBy("entity", "term").agg(contexts.alias("together"), F.countDistinct("copy").alias("beside")).where("together > 1")
    pairs = stored(pairs.join(seen, "entity"))
    # A term in more texts than this can't reach the least share with any entity.
    most = F.max(F.col("beside") + F.ceil((F.col("together") - 1) * F.lit(float(max(n_texts, 1)) ** (1 - GENERALISE_FROM)))).alias("most")
    least = near.groupBy("term").agg(F.countDistinct("copy").alias("least"))
    rare = pairs.groupBy("term").agg(most).join(least, "term").where("least <= most")
    spread = texts_of_terms(texts, rare).groupBy("term").agg(F.countDistinct("copy").alias("n_texts"), F.bool_or(F.isnull("copy")).alias("common")).where("not common")
    n, others = F.lit(float(max(n_texts, 2))), F.col("n_entity") - 1
    n_term = F.col("together") - 1 + F.greatest(F.col("n_texts") - F.col("beside"), F.lit(0))
    share = F.log((F.col("together") - 1) * n / (others * n_term)) / F.log(n / F.least(others, n - 0.5))
    disclosure = F.greatest(F.lit(0.0), F.least(F.lit(1.0), share))
    return pairs.join(spread, "term").select("entity", "term", disclosure.alias("disclosure")).where(F.col("disclosure") >= GENERALISE_FROM)


def texts_of_terms(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """(term, copy): different texts that hold each of `terms`; a null stands for more than `most` of them in one task."""
    sent = texts.sparkSession.sparkContext.broadcast({row.term: row.most for row in terms.collect()})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most, held = sent.value, defaultdict(set)
        for batch in batches if most else ():
            for value, copy in zip(batch.column("text"), batch.column("copy").to_pylist(), strict=True):
                for term in {word.strip(EDGES) for word in set(WORD.findall((value.as_py() or "").lower()))} & most.keys():
                    if len(held[term]) <= most[term]:
                        held[term].add(copy)
        rows = [(term, copy) for term, copies in held.items() for copy in (copies if len(copies) <= most[term] else [None])]
        term, copy = zip(*rows, strict=True) if rows else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(term, pa.string()), pa.array(copy, pa.int64())], ["term", "copy"])

    return texts.select("text", "copy").mapInArrow(search, "term string, copy bigint")


def redact(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """`docs` with each entity replaced by its kind in brackets, and each disclosing term by [TERM] or by nothing."""
    entities = F.transform("entities", lambda e: F.struct(e["start"], e["end"], F.concat(F.lit("["), F.upper(e["kind"]), F.lit("]")).alias("put")))
    put = lambda t: F.when(t["action"] == "generalise", "[TERM]").otherwise("").alias("put")
    terms = F.transform("terms", lambda t: F.struct(t["start"], t["end"], put(t)))
    cuts = F.when(F.col("terms").isNull(), entities).otherwise(F.concat(entities, terms))
    marks = findings.where("size(entities) > 0").groupBy(F.col("row_key").alias("_key")).agg(F.first(F.array_sort(cuts)).alias("_cuts"))

    @F.pandas_udf("string")
    def replaced(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([text if cut is None else _replace(text, cut) for text, cut in zip(texts, cuts, strict=True)])

    return docs.withColumn("_key", row_key()).join(marks, "_key", "left").withColumn("text", replaced("text", "_cuts")).select(docs.columns)


def _replace(text: str, cuts: list[dict]) -> str:
    out, done = [], 0
    for cut in cuts:
        if cut["start"] >= done:
            out += [text[done : cut["start"]], cut["put"]]
        done = max(done, cut["end"])
    return "".join([*out, text[done:]])
