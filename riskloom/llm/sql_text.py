"""Helpers for building row-level Spark SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable


def string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def array(items: Iterable[object]) -> str:
    return f"array({', '.join(map(str, items))})"


def bind_variables(body: str, **bindings: str) -> str:
    """Bind variables in ``body``. Each is evaluated once and may reference earlier bindings."""
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def prefix_scan(array_expr: str, step_expr: str) -> str:
    """Build a prefix scan over an integer array: 0, then the accumulator after each element.

    ``step_expr`` refers to the accumulator as ``so_far`` and the current element as ``item``.
    Appending to an array copies it, so the scan runs in blocks to avoid quadratic time.
    """
    block = "slice(items, block_no * block_size + 1, block_size)"
    append = (
        f"array_append(own, {bind_variables(step_expr, so_far='element_at(own, -1)')})"
    )
    block_scan = (
        f"aggregate({block}, array(element_at(done, -1)), (own, item) -> {append})"
    )
    block_indices = "sequence(0, int(size(items) / block_size))"
    merge = f"(done, block_no) -> concat(done, slice({block_scan}, 2, block_size))"
    full_scan = f"aggregate({block_indices}, array(0), {merge})"
    return bind_variables(
        full_scan, items=array_expr, block_size="int(sqrt(size(items))) + 16"
    )
