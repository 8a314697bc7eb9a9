"""Jobs that combine operators with persisted state. Each job can be interrupted at any point and safely rerun."""
