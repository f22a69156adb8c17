"""Plan inputs: report periods, site scopes and size-checked join helpers."""
