"""Models trained on earlier sessions and evaluated on later ones."""
