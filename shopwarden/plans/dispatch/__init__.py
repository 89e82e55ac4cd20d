"""Jobs that generate notices from a report and write them to the outbox and ledgers."""
