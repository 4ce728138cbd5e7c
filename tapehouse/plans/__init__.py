"""Multi-step jobs, from landed payloads to built models. Each can be interrupted at any point and safely rerun."""
