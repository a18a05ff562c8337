"""Quote and escape column names for use in SQL strings."""


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, so it can contain spaces, dots or keywords."""
    return "`" + name.replace("`", "``") + "`"


def literal(name: str) -> str:
    """Quote a name as a SQL string literal."""
    return "'" + name.replace("\\", "\\\\").replace("'", "\\'") + "'"
