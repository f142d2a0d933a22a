"""Common French names used for substitution masking. Changing a list changes every substitute drawn from it."""

LAST_NAMES = tuple("""
    Andre Arnaud Aubert Barbier Bernard Bertrand Blanc Blanchard Bonnet Bourgeois Boyer Brun Brunet Caron
    Chevalier Clement Colin David Denis Dubois Dufour Dumas Dumont Dupont Durand Duval Fabre Faure Fontaine
    Fournier Gaillard Garnier Gauthier Girard Giraud Guerin Henry Joly Lacroix Lambert Laurent Leclerc
    Lefebvre Legrand Lemaire Lemoine Leroux Leroy Marchand Martin Masson Mercier Meunier Michel Moreau Morel
    Morin Muller Noel Perrin Petit Picard Renard Renaud Richard Riviere Robert Robin Roche Rolland Rousseau
    Roussel Roux Roy Simon Thomas Vasseur Vidal Vincent Voisin
    """.split())

FIRST_NAMES = tuple("""
    Adèle Adrien Agathe Alain Alice Amélie Anaïs Antoine Arthur Aurélie Baptiste Benoît Bruno Camille Caroline
    Cécile Céline Charles Charlotte Chloé Claire Clément Damien Denise Diane Édouard Élise Élodie Émile Emma
    Étienne Fabien Florence François Gabriel Gaspard Guillaume Hélène Henri Hugo Inès Isabelle Jacques Jeanne
    Jules Julie Julien Juliette Laure Léa Léon Louis Louise Lucas Lucie Manon Marc Margot Marie Mathilde
    Mathieu Maxime Nathalie Nicolas Noémie Océane Olivier Paul Pauline Philippe Pierre Raphaël Rémi Sophie
    Suzanne Théo Valérie Victor Yves Zoé
    """.split())
