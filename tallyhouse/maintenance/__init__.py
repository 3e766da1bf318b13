"""Jobs that repair, reorganise or export a warehouse. Each is safe to interrupt and rerun."""
