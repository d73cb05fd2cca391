"""Strict JSON parsing and validation using Spark's VARIANT type.

``from_json`` is too permissive for validation: it coerces numbers to strings, turns mistyped fields
into nulls and ignores trailing content. A variant preserves each value's original type, so one
parse is enough to validate a document against its schema and extract its fields.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

TEXT = StringType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
TEXT_ARRAY = ArrayType(TEXT)
TEXT_MAP = MapType(TEXT, TEXT)
VARIANT = VariantType()

# Paths to the variant root and to the document parsed by ``with_parsed_json``, which stays nested to avoid a copy.
ROOT, PARSED = "$", "$[0]"

_VARIANT_KINDS = {TEXT: "STRING", FLAG: "BOOLEAN", INT: "BIGINT", LONG: "BIGINT"}
_END_SENTINEL = "end of document 5f0c1e7a"
# The variant parser rejects longer strings. ``from_json`` builds the same variant and has a configurable limit.
_VARIANT_PARSER_MAX_CHARS = 20_000_000
_STRICT_UNBOUNDED_JSON_OPTIONS = {
    "maxStringLen": "2147483647",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


def shape(
    required: dict[str, DataType] | None = None,
    optional: dict[str, DataType] | None = None,
) -> StructType:
    """Build the schema of a JSON object. Required keys must be present and non-null; unknown keys are ignored."""
    return StructType(
        [
            StructField(key, data_type, nullable=False)
            for key, data_type in (required or {}).items()
        ]
        + [StructField(key, data_type) for key, data_type in (optional or {}).items()]
    )


def with_parsed_json(df: DataFrame, text: Column | str, output_col: str) -> DataFrame:
    """Add the variant column ``output_col``, holding the parsed ``text`` at path ``PARSED``.

    The column is null unless ``text`` is exactly one JSON value. Duplicate keys keep the last value.
    Spark only supports that through a session config, which this function sets.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first value, so wrap the text in an array with a sentinel to detect trailing content.
    wrapped = F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]'))
    parsed_struct = F.from_json(
        F.concat(F.lit('{"list":'), wrapped, F.lit("}")),
        "list variant",
        _STRICT_UNBOUNDED_JSON_OPTIONS,
    )
    is_oversized = F.octet_length(text) >= _VARIANT_PARSER_MAX_CHARS
    parsed_df = df.withColumn(
        output_col,
        F.when(is_oversized, parsed_struct["list"]).otherwise(
            F.try_parse_json(wrapped)
        ),
    )
    return parsed_df.withColumn(
        output_col,
        F.when(
            F.try_variant_get(output_col, "$[1]", "string") == _END_SENTINEL,
            F.col(output_col),
        ),
    )


def any_true(conditions: Iterable[Column]) -> Column:
    """Combine conditions into a flat OR expression, treating null as false."""
    conditions = list(conditions)
    return F.greatest(F.lit(False), *conditions) if conditions else F.lit(False)


class JsonPath:
    """A path into a variant column, e.g. ``JsonPath(column)["State"]["Pid"]``."""

    def __init__(self, root: Column, path: str = ROOT):
        self._root = root
        self._path = path

    def __getitem__(self, key: str) -> JsonPath:
        return JsonPath(self._root, f"{self._path}.{key}")

    def either_case(self, key: str) -> JsonPath:
        """Look up ``key`` with a lowercase first letter, falling back to an uppercase one."""
        spellings = (key[0].lower() + key[1:], key[0].upper() + key[1:])
        return JsonPath(
            F.coalesce(*(self[spelling].variant() for spelling in spellings))
        )

    def variant(self) -> Column:
        return self._root if self._path == ROOT else self.read(VARIANT)

    def read(self, data_type: DataType) -> Column:
        """Cast the value to ``data_type``, allowing coercion. Intended for already validated documents."""
        return F.try_variant_get(self._root, self._path, data_type.simpleString())

    def read_or_default(self, data_type: DataType) -> Column:
        """Like ``read``, but replace null with an empty collection, false or 0."""
        if isinstance(data_type, ArrayType):
            default = F.array()
        elif isinstance(data_type, MapType):
            default = F.create_map()
        else:
            default = F.lit(False if data_type == FLAG else 0)
        return F.coalesce(self.read(data_type), default)

    def read_exactly(self, data_type: DataType) -> Column:
        """Return the scalar value if its type already matches ``data_type``, otherwise null."""
        return F.when(self._kind() == _VARIANT_KINDS[data_type], self.read(data_type))

    def elements(self) -> Column:
        """Return an array's elements as variants, or null if the value is not an array."""
        return self.read(ArrayType(VARIANT))

    def members(self) -> Column:
        """Return an object as a map from key to variant, or null if the value is not an object."""
        return self.read(MapType(TEXT, VARIANT))

    def is_malformed(self) -> Column:
        """Check whether the enclosing document failed to parse."""
        return self._root.isNull()

    def is_absent(self) -> Column:
        """Check whether the value is missing or JSON null."""
        return self.variant().isNull() | F.is_variant_null(self.variant())

    def is_present(self) -> Column:
        return ~self.is_absent()

    def is_object(self) -> Column:
        return self.read(StructType()).isNotNull()

    def is_mistyped(self, data_type: DataType) -> Column:
        """Return true if the value, or any declared nested value, is present with the wrong type.

        Otherwise the result is false or null.
        """
        if isinstance(data_type, StructType):
            field_checks = (
                self[f.name].is_mistyped(f.dataType)
                for f in data_type
                if f.dataType != VARIANT
            )
            return F.when(self.is_object(), any_true(field_checks)).otherwise(
                self.is_present()
            )
        if isinstance(data_type, ArrayType):
            return self._any_item_mistyped(self.elements(), data_type.elementType)
        if isinstance(data_type, MapType):
            return self._any_item_mistyped(
                F.map_values(self.members()), data_type.valueType
            )
        if data_type == INT:
            return (self._kind() != "VOID") & self.read_exactly(INT).isNull()
        return ~self._kind().isin("VOID", _VARIANT_KINDS[data_type])

    def is_incomplete(self, data_type: DataType) -> Column:
        """Check whether a correctly typed value is missing a required key at any depth."""
        return any_true(self._gaps(data_type))

    def any_element(self, predicate: Callable[[JsonPath], Column]) -> Column:
        return F.exists(self.elements(), lambda element: predicate(JsonPath(element)))

    def _kind(self) -> Column:
        return F.schema_of_variant(self.variant())

    def _any_item_mistyped(self, items: Column, item_type: DataType) -> Column:
        if item_type == VARIANT:
            return items.isNull() & self.is_present()
        has_invalid_item = F.exists(
            items,
            lambda item: F.is_variant_null(item)
            | JsonPath(item).is_mistyped(item_type),
        )
        return F.coalesce(has_invalid_item, self.is_present())

    def _gaps(self, data_type: DataType) -> list[Column]:
        if isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, StructType
        ):
            return [
                self.any_element(
                    lambda element: element.is_incomplete(data_type.elementType)
                )
            ]
        if not isinstance(data_type, StructType):
            return []
        missing_key_checks = []
        for field in data_type:
            value = self[field.name]
            if not field.nullable:
                is_struct = isinstance(field.dataType, StructType)
                missing_key_checks.append(
                    ~value.is_object() if is_struct else value.is_absent()
                )
            missing_key_checks += value._gaps(field.dataType)
        return (
            [self.is_object() & any_true(missing_key_checks)]
            if missing_key_checks
            else []
        )


class ShreddedObject(JsonPath):
    """A JSON object whose schema fields were extracted in a single pass by ``shred_fields``.

    A variant lookup scans the object's keys, whereas a lookup here is a struct field access.
    """

    def __init__(
        self, root: Column, fields: Column, schema: StructType, path: str = ROOT
    ):
        super().__init__(root, path)
        self._fields = fields
        self._declared = schema

    def __getitem__(self, key: str) -> JsonPath:
        if key not in self._declared.names:
            return super().__getitem__(key)
        data_type = self._declared[key].dataType
        if isinstance(data_type, StructType):
            return ShreddedObject(
                self._root, self._fields[key], data_type, f"{self._path}.{key}"
            )
        return JsonPath(self._fields[key])

    def is_object(self) -> Column:
        return self._fields.isNotNull()


def shred_fields(doc: JsonPath, schema: StructType) -> Column:
    """Shred an object into nested structs matching ``schema``, with a separate variant for each leaf field."""

    def to_variant_schema(data_type: DataType) -> DataType:
        if isinstance(data_type, StructType):
            return StructType(
                [
                    StructField(field.name, to_variant_schema(field.dataType))
                    for field in data_type
                ]
            )
        return VARIANT

    return doc.read(to_variant_schema(schema))
