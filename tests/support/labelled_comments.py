"""Synthetic, manually labelled comments for the tests. They are not used for model training."""

IDENTIFYING = [
    "Je suis la seule femme de l'équipe de nuit",
    "En tant que déléguée syndicale, j'attendais plus de droit du travail.",
    "Enceinte de sept mois, j'ai trouvé les chaises dures.",
    "À 61 ans, on apprend moins vite.",
    "La salle n'était pas accessible avec mon fauteuil roulant.",
    "Je viens de l'agence de Brest et le trajet est long.",
    "Mon chef m'a inscrit sans me demander mon avis.",
    "Étant dyslexique, les supports écrits me fatiguent.",
    "J’étais le plus jeune du groupe.",
    "Mme Lefort a monopolisé la parole.",
    "Rappelez-moi au 06 39 98 00 00.",
    "J'ai dû partir tôt pour chercher ma fille.",
    "Seul intérimaire de la session, je me suis senti à part.",
    "Je revenais d'un arrêt maladie de six mois.",
    "Je suis comptable et rien ne me concernait.",
    "Notre directrice dormait au fond de la salle.",
    "Mon diabète m'impose des pauses régulières.",
    "Je pars à la retraite en juin, donc peu utile.",
    "Celui qui conduit la navette du dépôt n'a rien suivi.",
    "Arrivé du Chili en janvier, je comprends mal les sigles.",
]

NON_IDENTIFYING = [
    "Merci à Excel et Word",
    "La partie sur PowerPoint et Teams était utile.",
    "Le seul bémol est la durée.",
    "La seule salle disponible était bruyante.",
    "Le module sur le handicap est très clair.",
    "Les logiciels datent d'il y a 15 ans.",
    "Très bon accueil à Lyon.",
    "Je suis satisfaite du contenu.",
    "Le rôle du responsable qualité est bien expliqué.",
    "La norme ISO et le Code du travail sont bien couverts.",
    "Mon avis est mitigé.",
    "J'ai appris beaucoup en 2 jours.",
    "Le site de formation est facile à trouver.",
    "Formation unique en son genre !",
    "Bravo à toute l'équipe.",
    "Le plus dur est de se lever tôt.",
    "Il faudrait un chapitre sur Python et Linux.",
    "Ma note reflète le manque de pratique.",
    "Le cadre est agréable.",
    "J'ai aimé le chapitre sur la maladie professionnelle.",
]
