"""Table storage, write strategies and exports."""
