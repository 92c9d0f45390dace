"""Column helpers that prevent name collisions between an operator's internal columns and the caller's."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sqltext import ident

# Word delimiters: space, plus the ASCII range from tab to carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"


def sanitize_text(name: str = "text") -> Column:
    """Cast a column to string, mapping null to an empty string and invalid UTF-8 to replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def row_hash(df: DataFrame) -> Column:
    """Hash all non-map columns, to partition rows evenly and deterministically across task retries."""
    return F.xxhash64(
        *(ident(name) for name, dtype in df.dtypes if "map<" not in dtype)
    )


class PassthroughColumns:
    """Passes non-input columns through an operator under temporary aliases to avoid name collisions.

    Attributes:
        rows: The DataFrame with ``input_cols`` unchanged and every other column aliased.
        names: The aliases of the passthrough columns.
    """

    def __init__(self, df: DataFrame, *input_cols: str) -> None:
        input_names = {name.lower(): name for name in input_cols}
        self._aliases = {
            name: input_names.get(name.lower(), f"_carried_{i}")
            for i, name in enumerate(df.columns)
        }
        self.rows = df.toDF(*self._aliases.values())
        self.names = [
            alias for alias in self._aliases.values() if alias not in input_cols
        ]

    def restore(
        self,
        result_df: DataFrame,
        output_cols: Sequence[str],
        without: Sequence[str] = (),
    ) -> DataFrame:
        """Restore the original column names and append ``output_cols``, replacing columns of the same name."""
        excluded = {name.lower() for name in (*output_cols, *without)}
        cols = [
            F.col(ident(alias)).alias(name)
            for name, alias in self._aliases.items()
            if name.lower() not in excluded
        ]
        return result_df.select(*cols, *output_cols)


def with_struct_fields(
    df: DataFrame, struct_col: Column, *input_cols: str
) -> DataFrame:
    """Append each field of a struct computed from ``input_cols``, replacing columns of the same name."""
    passthrough = PassthroughColumns(df, *input_cols)
    struct_df = passthrough.rows.withColumn("_fields", struct_col)
    names = struct_df.schema["_fields"].dataType.fieldNames()
    return passthrough.restore(
        struct_df.withColumns({name: F.col("_fields")[name] for name in names}), names
    )
