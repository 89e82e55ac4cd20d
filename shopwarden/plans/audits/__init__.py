"""Audits that verify each notice was sent to the correct seller exactly once."""
