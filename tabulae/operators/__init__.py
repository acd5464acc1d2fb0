"""DataFrame-to-DataFrame operators: profile, design, tables, patterns and reports."""
