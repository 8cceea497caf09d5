"""Boolean search expressions with AND, OR, NOT and parentheses.

An expression is kept in postfix order: terms, and the marks & | ! behind their operands.
Terms hold no punctuation, so marks and terms can't be confused.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BooleanType, StringType

from spindex.functions.text import clean, stem_words
from spindex.operators.search import divide, lookup
from spindex.sources.scratch import materialize

PIECE = r"[()]|[^() \t\n\x0B\f\r]+"
MARKS = {"and": "&", "or": "|", "not": "!"}
BINDING = {"|": 1, "&": 2, "!": 3}


def postfix(tokens: list[str] | None) -> list[str] | None:
    """Tokens in postfix order; None if they are malformed or hold no term.

    NOT binds tightest, then AND, then OR; operands side by side are joined by AND.
    """
    out, waiting, complete = [], [], False  # complete: an operand ends here

    def operator(mark: str) -> None:
        while waiting and waiting[-1] != "(" and BINDING[waiting[-1]] >= BINDING[mark]:
            out.append(waiting.pop())
        waiting.append(mark)

    for token in tokens or ():
        if token in ("&", "|", ")"):
            if not complete:
                return None
            if token != ")":
                operator(token)
                complete = False
                continue
            while waiting and waiting[-1] != "(":
                out.append(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
            continue
        if complete:
            operator("&")
        complete = token not in ("!", "(")
        (out if complete else waiting).append(token)
    if not complete or "(" in waiting:
        return None
    return out + waiting[::-1]


def holds(rule: list[str], held: set[str]) -> bool:
    """Whether an article that holds these of the rule's terms matches it."""
    stack: list[bool] = []
    for token in rule:
        if token == "!":
            stack.append(not stack.pop())
        elif token in BINDING:
            last = stack.pop()
            stack.append(stack.pop() & last if token == "&" else stack.pop() | last)
        else:
            stack.append(token in held)
    return stack[0]


@arrow_udf(ArrayType(StringType()))
def _postfix(tokens: pa.Array) -> pa.Array:
    return pa.array([postfix(t) for t in tokens.to_pylist()], pa.list_(pa.string()))


@arrow_udf(BooleanType())
def _holds(rules: pa.Array, held: pa.Array) -> pa.Array:
    return pa.array([holds(r, set(h)) for r, h in zip(rules.to_pylist(), held.to_pylist())], pa.bool_())


def expression(phrase: Column, stops: list[str]) -> Column:
    """The Boolean expression of a phrase in postfix order.

    Words become terms as in articles; those that give no term or the empty one are left out
    before the expression is read.
    """

    def token(piece: Column) -> Column:
        word = F.lower(clean(piece))
        found = F.when(piece.isin("(", ")"), piece)
        for name, mark in MARKS.items():
            found = found.when(F.lower(piece) == name, mark)
        return found.when(word.isin(stops), "").otherwise(word)

    return _postfix(F.array_remove(stem_words(F.transform(F.regexp_extract_all(phrase, F.lit(PIECE), 0), token)), ""))


def match_expressions(queries: DataFrame, index: DataFrame) -> DataFrame:
    """(qid, article_id) for queries (qid, size, rule) against postings (size, term, article_id).

    Plain conjunctions are answered from their rarest term. For the others, the terms
    that an article holds are collected, and each distinct set of held terms is evaluated
    once for a rule. A rule that is true without any term also matches the articles
    that hold none of its terms.
    """
    terms = F.filter("rule", lambda t: ~t.isin(*BINDING))
    plain = ~F.exists("rule", lambda t: t.isin("|", "!"))
    qterms = queries.select("qid", "size", "rule", plain.alias("plain"), F.explode(F.array_distinct(terms)).alias("term"))
    _, matches = divide(qterms.where("plain").select("qid", "size", "term"), index, ["qid", "size"], ["size"], True)

    others = qterms.where("not plain").select("qid", "size", "term")
    found = lookup(others, index, ["size"])
    held = materialize(
        others.join(found, ["size", "term"]).groupBy("qid", "article_id").agg(F.array_sort(F.collect_set("term")).alias("held"))
    )
    rules = queries.where(~plain)
    truths = materialize(
        held.select("qid", "held").distinct().join(rules.select("qid", "rule"), "qid")
        .select("qid", "held", _holds("rule", "held").alias("matched"))
    )
    some = held.join(truths.where("matched").select("qid", "held"), ["qid", "held"]).select("qid", "article_id")
    open_rules = materialize(rules.select("qid", "size", _holds("rule", F.array().cast("array<string>")).alias("matched"))).where("matched")
    everyone = index.join(open_rules.select("size").distinct(), "size", "left_semi").select("size", "article_id").distinct()
    none = open_rules.join(everyone, "size").select("qid", "article_id").join(held, ["qid", "article_id"], "left_anti")
    return matches.select("qid", "article_id").unionByName(some).unionByName(none)
