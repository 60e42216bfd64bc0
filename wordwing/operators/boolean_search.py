"""Boolean queries with arbitrarily nested AND, OR and NOT, evaluated on ``bitmaps``.

An expression looks like ``cat AND NOT (dog OR owl)``. NOT has the highest precedence, then AND,
then OR. Operators are uppercase; any other word is a case-insensitive term, and a term missing from
the index matches no document. NOT ranges over all documents, including those without terms.

Expressions are DataFrame rows, so the query plan does not depend on their number or depth. Each is
evaluated with word-level bitwise operations, once per chunk, and only in the chunks where one of
its terms occurs, unless it matches documents that contain none of its terms.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordwing.functions.evaluation import let, evaluate_once
from wordwing.operators import bitmaps
from wordwing.operators.bitmaps import ALL_DOCS_TERM, TermReader
from wordwing.plans.scratch import materialize
from wordwing.plans.skew import fan_out_join, lookup_join

OPERATORS = ("OR", "AND", "NOT")
_PRECEDENCE = {"(": 0, ")": 1, "OR": 1, "AND": 2, "NOT": 3}


def count_matches(searches: DataFrame, read_terms: TermReader) -> DataFrame:
    """Add ``n_docs``, ``first_line_id`` and ``last_line_id`` to rows that have an ``expression``.

    The line ids are null if nothing matches. A malformed or null expression raises ``ValueError``.
    """
    summaries = bitmaps.summarize_bitmaps(
        _compute_match_bitmaps(searches, read_terms), ["_digest"]
    )
    joined = lookup_join(
        searches.select("*", _digest()), summaries, ["_digest"], "left"
    )
    return joined.drop("_digest").fillna({"n_docs": 0})


def list_matches(searches: DataFrame, read_terms: TermReader) -> DataFrame:
    """Return each input row once per document matching its ``expression``, with the ``line_id``."""
    match_bitmaps = materialize(_compute_match_bitmaps(searches, read_terms))
    joined = fan_out_join(match_bitmaps, searches.select("*", _digest()), ["_digest"])
    return bitmaps.members(joined, searches.columns)


def to_postfix(expression: str) -> list[str]:
    """Convert an infix expression to postfix tokens using the shunting-yard algorithm."""
    output = []
    operator_stack = []
    expects_operand = True
    for token in re.findall(r"[()]|[^\s()]+", expression):
        follows_operand = token in ("AND", "OR", ")")
        if follows_operand == expects_operand:
            raise ValueError(
                f"{'a term' if expects_operand else 'AND or OR'} is missing before {token}"
            )
        while (
            follows_operand
            and operator_stack
            and _PRECEDENCE[operator_stack[-1]] >= _PRECEDENCE[token]
        ):
            output.append(operator_stack.pop())
        if token != ")":
            (operator_stack if token in _PRECEDENCE else output).append(token)
        elif operator_stack:
            operator_stack.pop()
        else:
            raise ValueError("a bracket is closed that was never opened")
        expects_operand = token in (*OPERATORS, "(")
    if expects_operand or "(" in operator_stack:
        raise ValueError(
            f"{'a term' if expects_operand else 'a bracket'} is missing at the end"
        )
    return output + operator_stack[::-1]


def _reorder_operands(steps: list[str]) -> list[str]:
    """Put the longer of two operands first, to keep the stack shallow under deep nesting."""
    operands = []
    for step in steps:
        if step not in OPERATORS:
            operands.append([])
        elif step != "NOT":
            shorter, operands[-1] = sorted((operands.pop(), operands[-1]), key=len)
            operands[-1] += shorter
        operands[-1].append(step)
    return operands.pop()


def _compile_expression(expression: str | None) -> tuple[list[str] | None, str | None]:
    """Return ``(postfix steps, None)``, or ``(None, error message)`` for a malformed expression.

    NOT also sets the bits of line ids that have no document. Those behave like empty documents, so
    they only need to be masked out if the expression matches an empty document.
    """
    try:
        steps = _reorder_operands(to_postfix(expression or ""))
    except ValueError as error:
        return None, f"malformed expression {expression!r:.200}: {error}"
    stack = []
    for step in steps:
        if step in ("AND", "OR"):
            stack.append((all if step == "AND" else any)([stack.pop(), stack.pop()]))
        else:
            stack.append(step == "NOT" and not stack.pop())
    return steps + [ALL_DOCS_TERM, "AND"] * stack.pop(), None


def _digest() -> Column:
    return F.unhex(F.sha2("expression", 256)).alias("_digest")


def _compute_match_bitmaps(searches: DataFrame, read_terms: TermReader) -> DataFrame:
    """Compute the bitmap of matches for each distinct expression, keyed by ``_digest``."""
    compile_udf = F.udf(
        _compile_expression, "steps array<string>, problem string", useArrow=True
    )
    expressions = searches.select("expression").distinct()
    compiled = materialize(
        expressions.select(_digest(), compile_udf("expression").alias("program"))
    )
    if malformed := compiled.select("program.problem").dropna().first():
        raise ValueError(malformed.problem)
    steps = F.transform(
        "program.steps",
        lambda step: F.when(step.isin(*OPERATORS), step).otherwise(F.lower(step)),
    )
    programs = compiled.select("_digest", steps.alias("steps"))
    terms = F.explode(F.array_except("steps", F.lit(list(OPERATORS)))).alias("term")
    query_terms = programs.select("_digest", terms)

    term_bitmaps = read_terms(query_terms.select("term"))
    operands = term_bitmaps.select(
        "term", "chunk", evaluate_once(bitmaps.to_dense_chunk("words")).alias("bits")
    )
    by_chunk = fan_out_join(operands, query_terms, ["term"]).groupBy("_digest", "chunk")
    chunk_operands = by_chunk.agg(
        F.collect_list(F.struct("term", "bits")).alias("operands")
    )
    match_bits = let(
        F.map_from_entries("operands"),
        lambda bits_by_term: _evaluate_postfix(F.col("steps"), bits_by_term),
    )
    words = bitmaps.to_sparse_chunk(match_bits).alias("words")
    return lookup_join(chunk_operands, programs, ["_digest"]).select(
        "_digest", "chunk", words
    )


def _evaluate_postfix(steps: Column, operands: Column) -> Column:
    """Evaluate postfix steps on a stack of dense chunks, with the top of the stack at index 0."""

    def apply_step(stack: Column, step: Column) -> Column:
        def pop_and_push(value: Column, n_popped: int) -> Column:
            return F.concat(F.array(value), F.slice(stack, n_popped + 1, F.size(stack)))

        def apply_binary_op(op: Callable[[Column, Column], Column]) -> Column:
            return pop_and_push(F.zip_with(stack[0], stack[1], op), 2)

        term_bits = F.coalesce(F.try_element_at(operands, step), bitmaps.empty_chunk())
        return (
            F.when(
                step == "AND",
                apply_binary_op(lambda left, right: left.bitwiseAND(right)),
            )
            .when(
                step == "OR", apply_binary_op(lambda left, right: left.bitwiseOR(right))
            )
            .when(step == "NOT", pop_and_push(F.transform(stack[0], F.bitwise_not), 1))
            .otherwise(pop_and_push(term_bits, 0))
        )

    return F.aggregate(steps, F.array().cast("array<array<bigint>>"), apply_step)[0]
