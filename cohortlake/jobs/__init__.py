"""Jobs that write data: extraction, staging, the typed model, the reports and the dashboard export.

Each job ends in a single commit, so it can be interrupted at any point and safely rerun.
"""
