"""DataFrame-to-DataFrame operators: typing, rule evaluation, contract and key
checks, the gate, profiles, duplicates, graphs over batches and history reports."""
