"""Models trained on human labels, for classification tasks that fixed patterns handle poorly."""
