"""Per-table rules that filter and transform rows before export. All tables are processed in a single pass."""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    expr,
    lit,
    map_concat,
    map_filter,
    sha2,
    to_json,
    transform,
    transform_keys,
    transform_values,
    when,
)

from kinledger.functions.payloads import parse_json_fields
from kinledger.operators.frames import (
    with_columns_evaluated_once,
    iter_job_parameters,
    materialise_small_df,
)

logger = logging.getLogger(__name__)

_PAYLOAD_ALIASES = {"row_data": "_new", "old_data": "_old"}


@dataclass(frozen=True)
class ChangeRule:
    """Filters and transformations for one table. Columns can be referenced by any current or former name.

    Attributes:
        change_types: the change types to export.
        where: a SQL predicate on ``fields``, the new row as a string map, e.g. ``fields.kind != 'scroll'``.
            Deletes contain only their key, so they always pass.
        drop: columns to remove.
        mask: columns to replace with a salted SHA-256 hash, so that equal values can still be joined.
        rename: a mapping from old to new column names.
    """

    change_types: tuple[str, ...] = ("Insert", "Update", "Delete")
    where: str = "true"
    drop: tuple[str, ...] = ()
    mask: tuple[str, ...] = ()
    rename: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if len(set(self.rename.values())) < len(self.rename):
            raise ValueError(f"Two fields cannot get the same name: {self.rename}")

    def passes(self) -> Column:
        """Return the export filter for changes and for full-export rows, which have a null ``change_type``."""
        change_type = col("change_type")
        is_included_type = change_type.isNull() | change_type.isin(*self.change_types)
        return is_included_type & (change_type.eqNullSafe("Delete") | expr(self.where))

    def rewrite(self, payload_column: str, salt: str) -> Column:
        """Drop, mask and rename the fields of a payload, preserving field order and JSON types."""
        if not (self.drop or self.mask or self.rename):
            return col(payload_column)

        def mask_value(name: Column, value: Column) -> Column:
            digest = sha2(concat(lit(salt), value.try_cast("string")), 256).cast(
                "variant"
            )
            return when(name.isin(list(self.mask)), digest).otherwise(value)

        retained_fields = map_filter(
            _PAYLOAD_ALIASES[payload_column], lambda name, _: self._keeps(name)
        )
        return to_json(
            transform_keys(
                transform_values(retained_fields, mask_value),
                lambda name, _: self._renamed(name),
            )
        )

    def redefine(self, columns: Column) -> Column:
        """Apply this rule to an array of column definitions. Masked columns become ``text``."""

        def redefine_column(column: Column) -> Column:
            as_text = column.withField("data_type", lit("text")).withField(
                "max_length", lit(None).cast("int")
            )
            retyped = when(
                column["column_name"].isin(list(self.mask)), as_text
            ).otherwise(column)
            return retyped.withField(
                "column_name", self._renamed(column["column_name"])
            )

        return transform(
            F.filter(columns, lambda column: self._keeps(column["column_name"])),
            redefine_column,
        )

    def _keeps(self, name: Column) -> Column:
        overwritten_names = set(self.rename.values()) - set(self.rename)
        return ~name.isin([*self.drop, *overwritten_names])

    def _renamed(self, name: Column) -> Column:
        return coalesce(
            *(when(name == old, new) for old, new in self.rename.items()), name
        )


@dataclass(frozen=True)
class _RuleBinding:
    """A ``rule`` resolved against one schema ``version``. ``aliases`` maps other versions' column names to this one's."""

    version: Row
    rule: ChangeRule
    aliases: Mapping[str, str]

    def holds(self) -> Column:
        """Check whether a row was written under this schema version. A null position belongs to the first version."""
        position = col("position")
        after = lit(self.version.after)
        until = lit(self.version.until)
        is_in_range = (after.isNull() | (after < position)) & coalesce(
            position <= until, lit(True)
        )
        return (col("table_name") == self.version.table_name) & is_in_range

    def fields(self) -> Column:
        """Return the new row as a string map, with each value also available under its column's aliases."""
        base_fields = map_filter("_new", lambda name, _: ~name.isin(list(self.aliases)))
        alias_fields = (
            create_map(lit(alias), col("_new")[name])
            for alias, name in self.aliases.items()
        )
        return transform_values(
            map_concat(base_fields, *alias_fields),
            lambda _, value: value.try_cast("string"),
        )


class ChangeRuleSet:
    """Rules bound to the columns of ``tables``, tracking column renames across schema ``versions``.

    A rule that removes a key column is rejected, since no consumer could apply its changes. Tables and columns that
    the rules reference but that never existed in the source are logged and listed in ``unmatched``.
    """

    def __init__(
        self,
        rules: Mapping[str, ChangeRule],
        tables: DataFrame,
        versions: DataFrame,
        salt: str,
    ):
        self._versions, self._salt = versions, salt
        self._bindings: list[_RuleBinding] = []
        self.unmatched = set(rules)
        if rules:
            versions_with_rules = versions.join(
                tables.filter(col("table_name").isin(list(rules))), "table_name"
            )
            version_rows = iter_job_parameters(
                versions_with_rules.select(*versions.columns, "primary_keys").orderBy(
                    "table_name"
                )
            )
            for table, table_versions in groupby(
                version_rows, lambda version: version.table_name
            ):
                self._bindings += self._bound(table, rules[table], list(table_versions))
        if self.unmatched:
            logger.warning(
                "The rules name what the source does not have: %s",
                ", ".join(sorted(self.unmatched)),
            )

    def layouts(self) -> DataFrame:
        """Return the schema versions with the rules applied to their ``columns``."""
        if not self._bindings:
            return self._versions
        output_columns = self._chosen(
            lambda binding: binding.rule.redefine(col("columns")), col("columns")
        )
        with_start_position = self._versions.withColumn("position", col("after") + 1)
        return materialise_small_df(
            with_start_position.withColumn("columns", output_columns).drop("position")
        )

    def on_changes(self, changes: DataFrame) -> DataFrame:
        """Filter and transform changes using their table's rule. Tables without a rule pass through unchanged.

        A malformed payload cannot be filtered or masked, so its change is left as is and flagged ``is_withheld``.
        """
        if not self._bindings:
            return changes.withColumn("is_withheld", lit(False))
        has_rule = col("table_name").isin(
            sorted({binding.version.table_name for binding in self._bindings})
        )
        parsed_payloads = {
            alias: parse_json_fields(when(has_rule, col(name)), "variant")
            for name, alias in _PAYLOAD_ALIASES.items()
        }
        is_malformed = col("_new").isNull() | (
            col("old_data").isNotNull() & col("_old").isNull()
        )
        flagged = with_columns_evaluated_once(
            with_columns_evaluated_once(changes, **parsed_payloads),
            is_withheld=has_rule & is_malformed,
            fields=self._chosen(_RuleBinding.fields, lit(None)),
        )

        def rewrite_payload(payload_column: str) -> Column:
            rewritten = self._chosen(
                lambda binding: binding.rule.rewrite(payload_column, self._salt),
                col(payload_column),
            )
            return when(col("is_withheld"), col(payload_column)).otherwise(rewritten)

        filtered = flagged.filter(
            col("is_withheld")
            | self._chosen(lambda binding: binding.rule.passes(), lit(True))
        )
        return filtered.withColumns(
            {name: rewrite_payload(name) for name in _PAYLOAD_ALIASES}
        ).select(*changes.columns, "is_withheld")

    def on_rows(self, rows: DataFrame) -> DataFrame:
        """Apply the rules to full-export ``row_data`` written at ``position``, dropping withheld rows."""
        as_changes = rows.withColumns(
            dict.fromkeys(("change_type", "old_data"), lit(None).cast("string"))
        )
        return (
            self.on_changes(as_changes).filter(~col("is_withheld")).select(rows.columns)
        )

    def _chosen(
        self, build_expr: Callable[[_RuleBinding], Column], default: Column
    ) -> Column:
        case_expr = when(lit(False), default)
        for binding in self._bindings:
            case_expr = case_expr.when(binding.holds(), build_expr(binding))
        return case_expr.otherwise(default)

    def _bound(
        self, table: str, rule: ChangeRule, versions: Sequence[Row]
    ) -> Iterator[_RuleBinding]:
        ids_by_name: dict[str, set[str]] = defaultdict(set)
        for column in (column for version in versions for column in version.columns):
            ids_by_name[column.column_name].add(column.column_id)
        self.unmatched.remove(table)
        self.unmatched |= {
            f"{table}.{name}"
            for name in {*rule.drop, *rule.mask, *rule.rename} - ids_by_name.keys()
        }
        removed_ids = (
            ids_by_name.get(name, ())
            for name in (*rule.drop, *rule.rename, *rule.rename.values())
        )
        if removed_keys := set(versions[0].primary_keys) & set().union(*removed_ids):
            raise ValueError(
                f"The rule for {table} removes the key columns {sorted(removed_keys)}."
            )

        for version in versions:
            resolved_names = {
                name: [
                    column.column_name
                    for column in version.columns
                    if column.column_id in column_ids
                ]
                for name, column_ids in ids_by_name.items()
            }
            aliases = {
                name: names[0]
                for name, names in resolved_names.items()
                if names and name not in names
            }
            resolved_rule = replace(
                rule,
                drop=(
                    *rule.drop,
                    *(
                        resolved
                        for name in rule.drop
                        for resolved in resolved_names.get(name, ())
                    ),
                ),
                mask=(
                    *rule.mask,
                    *(
                        resolved
                        for name in rule.mask
                        for resolved in resolved_names.get(name, ())
                    ),
                ),
                rename={aliases.get(old, old): new for old, new in rule.rename.items()},
            )
            yield _RuleBinding(version, resolved_rule, aliases)
