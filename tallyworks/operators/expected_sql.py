"""DuckDB SQL helpers shared by the reference queries."""


def is_strict_json(expr: str) -> str:
    """Build a JSON validity predicate that also rejects the trailing commas, NaN and Infinity that DuckDB accepts."""
    strings_masked = rf"""regexp_replace({expr}, '"([^"\\]|\\.)*"', '0', 'g')"""
    return rf"json_valid({expr}) AND NOT regexp_matches({strings_masked}, '(?i),\s*[\]}}]|nan|inf')"
