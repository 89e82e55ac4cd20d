"""Weekly seller scoring and notice escalation decisions."""
