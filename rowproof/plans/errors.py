"""The exception type shared across the rule model."""


class RuleError(ValueError):
    """A rule list cannot be applied as it stands."""
