"""Declared data contracts: required fields, lax types and value rules.

A contract is a value. ``TELEMETRY`` is the sensor-message contract the quality
gate enforces; any other table can declare its own (see ``validate_columns``).

Each field contributes at most one error, with precedence ``missing``, then
``invalid_type``, then the first failing rule. Errors are reported as
``'field:code'`` entries in field order, together with a readable message per
entry.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from dataclasses import field as dataclass_field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telegate.functions.payload import body_text, field, kind_of_schema, lax_double, variant_text, written_value
from telegate.functions.timefn import decimal_to_micros, timestamp_from_parts, timestamp_parts, without_exponent


# The first stages of ``staged_payload_checks`` look fields up, the others coerce them.
LOOKUP_STAGES = 3


@dataclass(frozen=True)
class Rule:
    """A check on a field's coerced value; ``check`` is true when it passes."""

    code: str
    check: Callable[[Column], Column]
    describe: Callable[[Column], Column]


def _fmt_number(x: float) -> str:
    return str(int(x)) if float(x).is_integer() else repr(float(x))


def range_rule(lo: float, hi: float, code: str = "out_of_range") -> Rule:
    """Inclusive bounds; NaN and infinite values fail."""
    lo_text, hi_text = _fmt_number(lo), _fmt_number(hi)
    return Rule(
        code=code,
        check=lambda v: v.between(F.lit(float(lo)), F.lit(float(hi))),
        describe=lambda v: F.format_string(
            f"value %s is outside {lo_text} to {hi_text}", v.cast("string")
        ),
    )


def one_of_rule(values: Sequence[str], code: str = "invalid_value") -> Rule:
    """The value must equal one of ``values`` exactly (case and spaces matter)."""
    allowed = list(values)
    listing = ", ".join(allowed)
    return Rule(
        code=code,
        check=lambda v: v.isin(allowed),
        describe=lambda v: F.format_string(f"value '%s' is not one of: {listing}", v),
    )


_KIND_NAMES = {
    "string": "a JSON string",
    "text": "a JSON string or number",
    "timestamp": "an ISO-8601 time or epoch number",
    "double": "a number",
}


@dataclass(frozen=True)
class FieldSpec:
    """One field: where it is read from, its kind and its rules.

    Kinds are ``string``, ``text`` (a string, or a number as the message spells it),
    ``timestamp`` and ``double``. A field that is not ``required`` may be absent, but is
    checked where it is present.
    """

    name: str
    output: str
    kind: str
    rules: tuple[Rule, ...] = dataclass_field(default_factory=tuple)
    required: bool = True


@dataclass(frozen=True)
class Contract:
    name: str
    fields: tuple[FieldSpec, ...]

    @property
    def field_names(self) -> list[str]:
        return [f.name for f in self.fields]


# The sensor telemetry contract: four required fields; readings in physical range.
TELEMETRY = Contract(
    name="telemetry",
    fields=(
        FieldSpec("device_id", "device_id", "string"),
        FieldSpec("timestamp", "event_timestamp", "timestamp"),
        FieldSpec("temperature", "temperature_value", "double", (range_rule(-50, 100),)),
        FieldSpec("humidity", "humidity_value", "double", (range_rule(0, 100),)),
    ),
)


@dataclass(frozen=True)
class FieldCheck:
    """Column expressions describing one field of one row."""

    spec: FieldSpec
    present: Column
    value: Column
    type_ok: Column
    rule_results: tuple[Column, ...]
    error_code: Column
    error_message: Column
    clean_value: Column


def check_field(spec: FieldSpec, present: Column, value: Column, type_ok: Column) -> FieldCheck:
    """Combine presence, type and rule checks of one field into its error."""
    results = tuple(rule.check(value) for rule in spec.rules)
    absent = F.lit(f"{spec.name}:missing") if spec.required else F.lit(None)
    code = F.when(~present, absent).when(~type_ok, F.lit(f"{spec.name}:invalid_type"))
    reason = F.lit(f"{spec.name}:missing (required field is absent)") if spec.required else F.lit(None)
    message = F.when(~present, reason).when(
        ~type_ok,
        F.lit(f"{spec.name}:invalid_type (expected {_KIND_NAMES.get(spec.kind, spec.kind)})"),
    )
    for rule, ok in zip(spec.rules, results):
        code = code.when(~ok, F.lit(f"{spec.name}:{rule.code}"))
        message = message.when(
            ~ok, F.concat(F.lit(f"{spec.name}:{rule.code} ("), rule.describe(value), F.lit(")"))
        )
    return FieldCheck(
        spec=spec,
        present=present,
        value=value,
        type_ok=type_ok,
        rule_results=results,
        error_code=code,
        error_message=message,
        clean_value=F.when(code.isNull(), value),
    )


def check_table_field(spec: FieldSpec, column: Column) -> FieldCheck:
    """Check a typed table column; a null counts as missing."""
    return check_field(spec, column.isNotNull(), column, F.lit(True))


def staged_payload_checks(
    contract: Contract, payload: str = "payload"
) -> tuple[list[dict[str, Column]], list[FieldCheck]]:
    """The contract's checks on a JSON object, split into stages.

    Each stage is a set of named columns computed from the previous stages only,
    to be added with one ``select`` each. Every VARIANT lookup, type test and
    coercion is then evaluated once per row and field, and the final checks refer
    to plain columns. The stages are: the field's VARIANT (``_r<i>``); whether it
    is present, its type name and text (``_p<i>``, ``_t<i>``, ``_s<i>``); its JSON
    kind (``_k<i>``) and, for times, its number without exponent (``_n<i>``); a time as a decimal or
    ISO text (``_td<i>``, ``_ti<i>``), then as microseconds or an instant (``_tm<i>``, ``_tc<i>``); the coerced
    value (``_x<i>``). The checks read only ``_p<i>`` and ``_x<i>``.
    """
    stages: list[dict[str, Column]] = [{}, {}, {}, {}, {}, {}]
    checks = []
    for i, spec in enumerate(contract.fields):
        r, t, s, k, x, p = (F.col(f"_{c}{i}") for c in "rtskxp")
        stages[0][f"_r{i}"] = field(F.col(payload), spec.name)
        stages[1][f"_p{i}"] = r.isNotNull()
        stages[1][f"_t{i}"] = F.schema_of_variant(r)
        if spec.kind == "timestamp":  # read from numbers too; elsewhere only a string's text is used
            stages[1][f"_s{i}"] = variant_text(r)
        else:
            stages[2][f"_s{i}"] = F.when(t == "STRING", variant_text(r))
        stages[2][f"_k{i}"] = kind_of_schema(t)
        if spec.kind == "timestamp":
            stages[2][f"_n{i}"] = without_exponent(s)
            stages[3][f"_td{i}"], stages[3][f"_ti{i}"] = timestamp_parts(k, s, F.col(f"_n{i}"))
            stages[4][f"_tm{i}"] = decimal_to_micros(F.col(f"_td{i}"))
            stages[4][f"_tc{i}"] = F.col(f"_ti{i}").try_cast("timestamp")
            stages[5][f"_x{i}"] = timestamp_from_parts(F.col(f"_tm{i}"), F.col(f"_tc{i}"))
        elif spec.kind == "double":
            stages[3][f"_x{i}"] = lax_double(r, k, s)
        elif spec.kind == "string":
            stages[3][f"_x{i}"] = F.when(k == "string", s)
        elif spec.kind == "text":
            written = written_value(body_text("value"), spec.name)
            stages[3][f"_x{i}"] = F.when(k == "string", s).when(k == "number", written)
        else:
            raise ValueError(f"unknown field kind {spec.kind}")
        checks.append(check_field(spec, p, x, x.isNotNull()))
    return [stage for stage in stages if stage], checks


def errors_of(checks: Sequence[FieldCheck]) -> tuple[Column, Column]:
    """The error codes and readable reason of a row, fields in contract order."""
    codes = F.array_compact(F.array(*[c.error_code for c in checks]))
    reason = F.array_join(F.array_compact(F.array(*[c.error_message for c in checks])), "; ")
    return codes, reason


def validate_columns(
    df: DataFrame, contract: Contract, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply a contract to the typed columns of a table.

    Returns ``keep`` columns plus ``is_valid`` and ``error_codes`` (fields in contract
    order; never null).
    """
    checks = [check_table_field(spec, F.col(spec.name)) for spec in contract.fields]
    codes, reason = errors_of(checks)
    return df.select(
        *keep,
        (F.size(codes) == 0).alias("is_valid"),
        codes.alias("error_codes"),
        reason.alias("error_reason"),
    )
