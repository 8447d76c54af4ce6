"""Operators that clean, select, mix and pack text for language-model training."""
