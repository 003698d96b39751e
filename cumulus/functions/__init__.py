"""Column expressions: log-line parsing, article rules, tokenizers and predicates."""
